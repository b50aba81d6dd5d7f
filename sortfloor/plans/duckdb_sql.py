"""What the jobs return, stated as DuckDB SQL over the raw feeds.

Each constant is one self-contained statement over the six raw tables
registered as views under their feed names.  They are written directly in
SQL, independent of the Spark code, so tests can run both and compare.
Shared cleaning steps are common table expressions joined into each
statement.
"""

from __future__ import annotations

_TS = "try_strptime({c}, '%Y-%m-%dT%H:%M:%S.%gZ')"


def _ts(c: str) -> str:
    return _TS.format(c=c)


CTE_CLEAN_DIES = f"""
clean_dies AS (
  SELECT part_id, upper(trim(site)) AS site, tester_id, wafer_id, lot_id,
         upper(trim(foundry)) AS foundry, upper(trim(product)) AS product,
         {_ts('timestamp')} AS timestamp,
         CAST({_ts('timestamp')} AS DATE) AS date,
         CAST(date_trunc('week', CAST({_ts('timestamp')} AS DATE)) AS DATE) AS week_start,
         soft_bin, hard_bin, pass_flag, retest_flag, program_version, probe_card_id, handler_id,
         CAST(x_coord AS INTEGER) AS die_x, CAST(y_coord AS INTEGER) AS die_y
  FROM die_results
  WHERE coalesce(part_id IS NOT NULL AND wafer_id IS NOT NULL AND lot_id IS NOT NULL, false)
    AND coalesce(x_coord >= 0 AND y_coord >= 0, false)
)"""

CTE_JOINED_PARAMS = f"""
joined_params AS (
  SELECT p.part_id, CAST({_ts('p.timestamp')} AS DATE) AS date,
         coalesce(d.site, upper(trim(p.site))) AS site,
         coalesce(d.product, upper(trim(p.product))) AS product,
         coalesce(d.wafer_id, p.wafer_id) AS wafer_id,
         upper(trim(p.param_code)) AS param_code, p.value, p.lsl, p.usl
  FROM param_results p LEFT JOIN clean_dies d ON p.part_id = d.part_id
  WHERE coalesce(p.part_id IS NOT NULL, false)
    AND coalesce(p.value IS NOT NULL AND NOT isnan(p.value), false)
),
param_base AS (
  SELECT site, product, param_code, avg(value) AS baseline_mean, stddev_pop(value) AS baseline_std
  FROM joined_params
  WHERE date BETWEEN DATE '2025-07-28' AND DATE '2025-08-17'
  GROUP BY site, product, param_code
),
scored_params AS (
  SELECT j.part_id, j.date, j.site, j.product, j.wafer_id, j.param_code, j.value, j.lsl, j.usl,
         CASE WHEN b.baseline_std IS NOT NULL AND b.baseline_std <> 0
              THEN (j.value - b.baseline_mean) / b.baseline_std END AS zscore,
         CASE WHEN j.lsl IS NOT NULL AND j.usl IS NOT NULL AND j.lsl < j.usl
                THEN least((j.usl - j.value) / (3 * nullif(b.baseline_std, 0)),
                           (j.value - j.lsl) / (3 * nullif(b.baseline_std, 0)))
              WHEN j.usl IS NOT NULL THEN (j.usl - j.value) / (3 * nullif(b.baseline_std, 0))
              WHEN j.lsl IS NOT NULL THEN (j.value - j.lsl) / (3 * nullif(b.baseline_std, 0)) END AS cpk,
         coalesce(j.value < j.lsl, false) OR coalesce(j.value > j.usl, false) AS limit_breach
  FROM joined_params j LEFT JOIN param_base b
    ON j.site IS NOT DISTINCT FROM b.site AND j.product IS NOT DISTINCT FROM b.product
   AND j.param_code IS NOT DISTINCT FROM b.param_code
)"""

CTE_KPIS = """
kpi_counts AS (
  SELECT date, site, product, foundry, count(*) AS dies_tested,
         count_if(pass_flag AND NOT retest_flag) AS dies_pass_fp,
         count_if(NOT pass_flag) AS dies_fail, count_if(retest_flag) AS dies_retest
  FROM clean_dies WHERE date IS NOT NULL
  GROUP BY date, site, product, foundry
),
kpis AS (
  SELECT date, site, product, foundry,
         CAST(dies_tested AS BIGINT) AS dies_tested, CAST(dies_pass_fp AS BIGINT) AS dies_pass_fp,
         CAST(dies_fail AS BIGINT) AS dies_fail,
         round(dies_pass_fp / dies_tested, 4) AS fpy,
         round(dies_retest / dies_tested, 4) AS retest_rate,
         round(avg(dies_pass_fp / dies_tested) OVER (PARTITION BY site, product, foundry ORDER BY date
               ROWS BETWEEN 21 PRECEDING AND 1 PRECEDING), 4) AS fpy_baseline_21d
  FROM kpi_counts
)"""

CTE_THROUGHPUT = """
tester_day AS (
  SELECT date, site, product, tester_id, count(*) AS dies,
         (floor(epoch(max(timestamp))) - floor(epoch(min(timestamp)))) / 3600.0 AS hours
  FROM clean_dies WHERE timestamp IS NOT NULL
  GROUP BY date, site, product, tester_id
),
throughput AS (
  SELECT date, site, product,
         round(avg(CASE WHEN hours > 0 THEN dies / hours END), 2) AS avg_units_per_hour,
         CAST(sum(dies) AS BIGINT) AS dies_tested
  FROM tester_day GROUP BY date, site, product
)"""

CTE_IMPACT = """
impact_daily AS (
  SELECT date, site,
         sum(CASE WHEN fpy_baseline_21d IS NULL THEN 0
                  ELSE greatest(0, round(fpy_baseline_21d * dies_tested) - dies_pass_fp) END) AS lost,
         round(sum(round(15.0 * CASE WHEN fpy_baseline_21d IS NULL THEN 0
                                     ELSE greatest(0, fpy_baseline_21d * dies_tested - dies_pass_fp) END
                         + 0.35 * retest_rate * dies_tested, 2)), 2) AS cost
  FROM kpis WHERE product = 'MX-7' GROUP BY date, site
),
impact AS (
  SELECT date, site,
         CAST(sum(lost) OVER (PARTITION BY site ORDER BY date ROWS UNBOUNDED PRECEDING) AS BIGINT)
           AS cumulative_lost_dies,
         round(sum(cost) OVER (PARTITION BY site ORDER BY date ROWS UNBOUNDED PRECEDING), 2)
           AS cumulative_cost_usd
  FROM impact_daily
)"""

CTE_BINS = """
bin_counts AS (
  SELECT week_start, site, product, hard_bin, count(*) AS die_count
  FROM clean_dies
  WHERE week_start IS NOT NULL AND hard_bin NOT IN ('HB_001', 'HB_002')
  GROUP BY week_start, site, product, hard_bin
),
bins AS (
  SELECT week_start, site, product, CASE WHEN rn <= 5 THEN hard_bin ELSE 'Other' END AS hard_bin,
         CAST(sum(die_count) AS BIGINT) AS die_count
  FROM (SELECT *, row_number() OVER (PARTITION BY week_start, site, product
                                      ORDER BY die_count DESC, hard_bin) AS rn FROM bin_counts)
  GROUP BY 1, 2, 3, 4
)"""

CTE_DRIFT = """
drift AS (
  SELECT date, site, product, param_code, round(avg(zscore), 4) AS mean_z,
         round(avg(CASE WHEN limit_breach THEN 1.0 ELSE 0.0 END), 4) AS pct_limit_breach
  FROM scored_params
  WHERE date IS NOT NULL AND param_code IN ('PT_0210', 'PT_0217', 'PT_0103')
  GROUP BY date, site, product, param_code
)"""

CTE_CHANGES = f"""
clean_changes AS (
  SELECT {_ts('change_time')} AS change_time, CAST({_ts('change_time')} AS DATE) AS date,
         CAST(date_trunc('week', CAST({_ts('change_time')} AS DATE)) AS DATE) AS week_start,
         upper(trim(site)) AS site, tester_id, lower(trim(change_type)) AS change_type,
         scope, ecr_id, details
  FROM equip_changes
  WHERE coalesce(change_time IS NOT NULL AND tester_id IS NOT NULL, false)
)"""


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


CLEAN_DIE_RESULTS = with_ctes(CTE_CLEAN_DIES) + "SELECT * FROM clean_dies"

CLEAN_PARAM_RESULTS = with_ctes(CTE_CLEAN_DIES, CTE_JOINED_PARAMS) + """
SELECT part_id, date, site, product, wafer_id, param_code, value, lsl, usl, zscore, cpk, limit_breach
FROM scored_params"""

PARAM_BASELINE = with_ctes(CTE_CLEAN_DIES, CTE_JOINED_PARAMS) + "SELECT * FROM param_base"

CLEAN_EQUIP_CHANGES = with_ctes(CTE_CHANGES) + "SELECT * FROM clean_changes"

CLEAN_WAFER_MASTER = """
SELECT lot_id, wafer_id, upper(trim(product)) AS product, upper(trim(foundry)) AS foundry,
       dies_per_wafer_expected, start_date, upper(trim(site_planned)) AS site_planned
FROM wafer_master
WHERE coalesce(wafer_id IS NOT NULL AND lot_id IS NOT NULL, false)"""

CLEAN_WAFER_LABELS = f"""
SELECT wafer_id, reviewed_pattern, reviewer, {_ts('review_time')} AS review_time
FROM wafer_labels
WHERE coalesce(wafer_id IS NOT NULL AND reviewed_pattern IS NOT NULL, false)"""

DAILY_TEST_KPIS = with_ctes(CTE_CLEAN_DIES, CTE_KPIS) + "SELECT * FROM kpis"

WEEKLY_BIN_MIX = with_ctes(CTE_CLEAN_DIES, CTE_BINS) + "SELECT * FROM bins"

PARAM_DRIFT_DAILY = with_ctes(CTE_CLEAN_DIES, CTE_JOINED_PARAMS, CTE_DRIFT) + "SELECT * FROM drift"

THROUGHPUT_DAILY = with_ctes(CTE_CLEAN_DIES, CTE_THROUGHPUT) + "SELECT * FROM throughput"

IMPACT_CUMULATIVE = with_ctes(CTE_CLEAN_DIES, CTE_KPIS, CTE_IMPACT) + "SELECT * FROM impact"

FILTER_BRIDGE = with_ctes(CTE_CLEAN_DIES) + """
SELECT min(date) AS min_date, max(date) AS max_date,
       coalesce(list_sort(list(DISTINCT site) FILTER (WHERE site IS NOT NULL)), []) AS sites,
       coalesce(list_sort(list(DISTINCT product) FILTER (WHERE product IS NOT NULL)), []) AS products,
       coalesce(list_sort(list(DISTINCT foundry) FILTER (WHERE foundry IS NOT NULL)), []) AS foundries,
       coalesce(list_sort(list(DISTINCT tester_id) FILTER (WHERE tester_id IS NOT NULL)), []) AS tester_ids,
       coalesce(list_sort(list(DISTINCT wafer_id) FILTER (WHERE wafer_id IS NOT NULL)), []) AS wafer_ids,
       coalesce(list_sort(list(DISTINCT lot_id) FILTER (WHERE lot_id IS NOT NULL)), []) AS lot_ids
FROM clean_dies"""

COUNTER_DIES_30D = with_ctes(CTE_CLEAN_DIES) + """
SELECT CAST(count(*) AS BIGINT) AS total_dies_30d FROM clean_dies
WHERE date BETWEEN (SELECT max(date) FROM clean_dies) - INTERVAL 29 DAY AND (SELECT max(date) FROM clean_dies)"""

COUNTER_FPY_14D = with_ctes(CTE_CLEAN_DIES, CTE_KPIS) + """
SELECT round(avg(fpy), 4) AS avg_fpy_14d FROM kpis
WHERE date BETWEEN (SELECT max(date) FROM kpis) - INTERVAL 13 DAY AND (SELECT max(date) FROM kpis)"""

COUNTER_RETEST_14D = with_ctes(CTE_CLEAN_DIES, CTE_KPIS) + """
SELECT round(avg(retest_rate), 4) AS avg_retest_rate_14d FROM kpis
WHERE date BETWEEN (SELECT max(date) FROM kpis) - INTERVAL 13 DAY AND (SELECT max(date) FROM kpis)"""

COUNTER_UPH_7D = with_ctes(CTE_CLEAN_DIES, CTE_THROUGHPUT) + """
SELECT round(avg(avg_units_per_hour), 2) AS avg_uph_7d FROM throughput
WHERE date BETWEEN (SELECT max(date) FROM throughput) - INTERVAL 6 DAY AND (SELECT max(date) FROM throughput)"""

INGEST_QUALITY_METRICS = """
SELECT feed, rule, action, CAST(passed AS BIGINT) AS rows_passed, CAST(n - passed AS BIGINT) AS rows_failed
FROM (
  SELECT 'die_results' AS feed, 'valid_part_id' AS rule, 'drop' AS action,
         count_if(coalesce(part_id IS NOT NULL AND wafer_id IS NOT NULL AND lot_id IS NOT NULL, false)) AS passed,
         count(*) AS n FROM die_results
  UNION ALL SELECT 'die_results', 'valid_die_coords', 'drop',
         count_if(coalesce(x_coord >= 0 AND y_coord >= 0, false)), count(*) FROM die_results
  UNION ALL SELECT 'die_results', 'known_site', 'warn',
         count_if(coalesce(site IN ('AUS', 'HSC', 'PNG'), false)), count(*) FROM die_results
  UNION ALL SELECT 'die_results', 'known_hard_bin', 'warn',
         count_if(coalesce(regexp_full_match(hard_bin, 'HB_[0-9]{3}'), false)), count(*) FROM die_results
  UNION ALL SELECT 'param_results', 'valid_part_id', 'drop',
         count_if(coalesce(part_id IS NOT NULL, false)), count(*) FROM param_results
  UNION ALL SELECT 'param_results', 'known_param', 'warn',
         count_if(coalesce(param_code IN ('PT_0210', 'PT_0217', 'PT_0103', 'PT_0301'), false)), count(*)
         FROM param_results
  UNION ALL SELECT 'param_results', 'finite_value', 'drop',
         count_if(coalesce(value IS NOT NULL AND NOT isnan(value), false)), count(*) FROM param_results
  UNION ALL SELECT 'wafer_master', 'valid_wafer', 'drop',
         count_if(coalesce(wafer_id IS NOT NULL AND lot_id IS NOT NULL, false)), count(*) FROM wafer_master
  UNION ALL SELECT 'wafer_master', 'positive_die_count', 'warn',
         count_if(coalesce(dies_per_wafer_expected > 0, false)), count(*) FROM wafer_master
  UNION ALL SELECT 'equip_changes', 'valid_change', 'drop',
         count_if(coalesce(change_time IS NOT NULL AND tester_id IS NOT NULL, false)), count(*)
         FROM equip_changes
  UNION ALL SELECT 'wafer_labels', 'valid_label', 'drop',
         count_if(coalesce(wafer_id IS NOT NULL AND reviewed_pattern IS NOT NULL, false)), count(*)
         FROM wafer_labels
)"""

CTE_SESSIONS = """
session_agg AS (
  SELECT wafer_id, min(timestamp) AS sort_start, max(timestamp) AS sort_end,
         CAST(min(timestamp) AS DATE) AS sort_date,
         CAST(count(*) AS BIGINT) AS dies_tested, CAST(count_if(pass_flag) AS BIGINT) AS dies_pass,
         CAST(count_if(retest_flag) AS BIGINT) AS dies_retested,
         min(die_x) AS x0, max(die_x) AS x1, min(die_y) AS y0, max(die_y) AS y1
  FROM clean_dies GROUP BY wafer_id
),
session_first AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY wafer_id ORDER BY timestamp NULLS LAST, part_id) AS rn
    FROM clean_dies) WHERE rn = 1
),
sessions AS (
  SELECT a.wafer_id, f.lot_id, f.site, f.product, f.foundry, f.tester_id, f.probe_card_id, f.handler_id,
         f.program_version, a.sort_start, a.sort_end, a.sort_date,
         CAST(date_trunc('week', a.sort_date) AS DATE) AS week_start,
         a.dies_tested, a.dies_pass, a.dies_retested, round(a.dies_pass / a.dies_tested, 4) AS wafer_yield,
         (a.x0 + a.x1) / 2.0 AS center_x, (a.y0 + a.y1) / 2.0 AS center_y, (a.x1 - a.x0) / 2.0 AS radius_dies
  FROM session_agg a JOIN session_first f ON a.wafer_id = f.wafer_id
),
map_raw AS (
  SELECT d.*, s.lot_id AS s_lot_id, s.site AS s_site, s.product AS s_product, s.tester_id AS s_tester_id,
         s.probe_card_id AS s_probe_card_id, s.sort_date AS s_sort_date,
         d.die_x - s.center_x AS dx, d.die_y - s.center_y AS dy,
         sqrt((d.die_x - s.center_x) * (d.die_x - s.center_x) + (d.die_y - s.center_y) * (d.die_y - s.center_y))
           / nullif(s.radius_dies, 0) AS ratio
  FROM clean_dies d JOIN sessions s ON d.wafer_id = s.wafer_id
),
dies_map AS (
  SELECT wafer_id, s_lot_id AS lot_id, s_site AS site, s_product AS product, s_tester_id AS tester_id,
         s_probe_card_id AS probe_card_id, s_sort_date AS sort_date, die_x, die_y,
         round(ratio, 4) AS r_norm, atan2(dy, dx) AS theta,
         CASE WHEN ratio < 0.35 THEN 'Center' WHEN ratio < 0.65 THEN 'Inner'
              WHEN ratio < 0.82 THEN 'Outer' ELSE 'Edge' END AS radial_zone,
         hard_bin, soft_bin, pass_flag, retest_flag,
         CASE WHEN pass_flag THEN 'Pass' ELSE hard_bin END AS bin_label
  FROM map_raw
)"""

CTE_ZONES = """
map_rings AS (
  SELECT *, CASE WHEN r_norm < 0.35 THEN 0 WHEN r_norm < 0.65 THEN 1 WHEN r_norm < 0.82 THEN 2 ELSE 3 END AS ring,
         NOT pass_flag AS fail
  FROM dies_map
),
zones AS (
  SELECT wafer_id, CAST(count(*) AS BIGINT) AS n_dies, CAST(count_if(fail) AS BIGINT) AS n_fail,
         count_if(fail) / count(*) AS fail_rate,
         avg(CASE WHEN ring = 0 THEN CASE WHEN fail THEN 1.0 ELSE 0.0 END END) AS center_fail_rate,
         avg(CASE WHEN ring = 1 THEN CASE WHEN fail THEN 1.0 ELSE 0.0 END END) AS inner_fail_rate,
         avg(CASE WHEN ring = 2 THEN CASE WHEN fail THEN 1.0 ELSE 0.0 END END) AS outer_fail_rate,
         avg(CASE WHEN ring = 3 THEN CASE WHEN fail THEN 1.0 ELSE 0.0 END END) AS edge_fail_rate,
         sqrt(power(avg(CASE WHEN fail AND r_norm >= 0.75 THEN cos(theta) END), 2)
              + power(avg(CASE WHEN fail AND r_norm >= 0.75 THEN sin(theta) END), 2)) AS edge_fail_angular_conc,
         sqrt(power(avg(CASE WHEN fail AND r_norm >= 0.2 AND r_norm < 0.75 THEN cos(theta) END), 2)
              + power(avg(CASE WHEN fail AND r_norm >= 0.2 AND r_norm < 0.75 THEN sin(theta) END), 2))
           AS inner_fail_angular_conc
  FROM map_rings GROUP BY wafer_id
),
rs_cells AS (
  SELECT wafer_id, ring, CASE WHEN ring = 0 THEN 0 ELSE least(7, CAST(floor((theta + pi()) / (pi() / 4)) AS INTEGER)) END AS sector,
         count(*) AS n, count_if(fail) AS k
  FROM map_rings GROUP BY 1, 2, 3
),
chi2 AS (
  SELECT c.wafer_id, CAST(count(*) AS BIGINT) AS n_cells,
         sum((c.k - c.n * z.fail_rate) * (c.k - c.n * z.fail_rate)
             / nullif(c.n * z.fail_rate * (1 - z.fail_rate), 0)) / nullif(count(*) - 1, 0) AS spatial_chi2_ratio
  FROM rs_cells c JOIN zones z ON c.wafer_id = z.wafer_id GROUP BY c.wafer_id
),
fail_rows AS (SELECT wafer_id, die_x, die_y, r_norm FROM dies_map WHERE NOT pass_flag),
clustered AS (
  SELECT DISTINCT a.wafer_id, a.die_x, a.die_y, a.r_norm FROM fail_rows a
  WHERE (SELECT count(*) FROM fail_rows b
         WHERE b.wafer_id = a.wafer_id AND b.die_x BETWEEN a.die_x - 1 AND a.die_x + 1
           AND b.die_y BETWEEN a.die_y - 1 AND a.die_y + 1
           AND NOT (b.die_x = a.die_x AND b.die_y = a.die_y)) >= 2
),
shape AS (
  SELECT z.wafer_id, CAST(coalesce(s.n, 0) AS BIGINT) AS n_clustered_fail,
         coalesce(s.n, 0) / greatest(z.n_fail * (1 - power(1 - z.fail_rate, 8)
                                     - 8 * z.fail_rate * power(1 - z.fail_rate, 7)), 1.0) AS cluster_excess,
         s.mean_r AS clustered_mean_r,
         ((s.vx + s.vy) / 2 + sqrt(power((s.vx - s.vy) / 2, 2) + s.cxy * s.cxy))
           / greatest((s.vx + s.vy) / 2 - sqrt(power((s.vx - s.vy) / 2, 2) + s.cxy * s.cxy), 0.05)
           AS clustered_elongation
  FROM zones z LEFT JOIN (
    SELECT wafer_id, count(*) AS n, avg(r_norm) AS mean_r, var_pop(die_x) AS vx, var_pop(die_y) AS vy,
           covar_pop(die_x, die_y) AS cxy
    FROM clustered GROUP BY wafer_id) s ON z.wafer_id = s.wafer_id
),
unrounded AS (
  SELECT z.*, c.spatial_chi2_ratio, s.n_clustered_fail, s.cluster_excess, s.clustered_mean_r, s.clustered_elongation
  FROM zones z JOIN chi2 c ON z.wafer_id = c.wafer_id JOIN shape s ON z.wafer_id = s.wafer_id
),
rule_classes AS (
  SELECT wafer_id, CASE
    WHEN fail_rate >= 0.5 THEN 'Near-full'
    WHEN n_clustered_fail < 5 OR (spatial_chi2_ratio < 2.0 AND cluster_excess < 2.0)
      THEN CASE WHEN fail_rate >= 0.08 THEN 'Random' ELSE 'None' END
    WHEN clustered_mean_r >= 0.75 THEN CASE WHEN edge_fail_angular_conc >= 0.5 THEN 'Edge-Loc' ELSE 'Edge-Ring' END
    WHEN clustered_elongation >= 15 AND n_clustered_fail >= 6 THEN 'Scratch'
    WHEN center_fail_rate >= greatest(inner_fail_rate, outer_fail_rate, edge_fail_rate) AND clustered_mean_r < 0.4
      THEN 'Center'
    WHEN inner_fail_angular_conc < 0.35 AND clustered_mean_r BETWEEN 0.3 AND 0.75 THEN 'Donut'
    ELSE 'Loc' END AS rule_pattern_class
  FROM unrounded
),
labels AS (
  SELECT wafer_id, reviewed_pattern FROM wafer_labels
  WHERE coalesce(wafer_id IS NOT NULL AND reviewed_pattern IS NOT NULL, false)
),
spatial AS (
  SELECT u.wafer_id, u.n_dies, u.n_fail, round(u.fail_rate, 4) AS fail_rate,
         round(u.center_fail_rate, 4) AS center_fail_rate, round(u.inner_fail_rate, 4) AS inner_fail_rate,
         round(u.outer_fail_rate, 4) AS outer_fail_rate, round(u.edge_fail_rate, 4) AS edge_fail_rate,
         round(u.edge_fail_angular_conc, 3) AS edge_fail_angular_conc,
         round(u.inner_fail_angular_conc, 3) AS inner_fail_angular_conc,
         round(u.spatial_chi2_ratio, 2) AS spatial_chi2_ratio, u.n_clustered_fail,
         round(u.cluster_excess, 2) AS cluster_excess, round(u.clustered_mean_r, 3) AS clustered_mean_r,
         round(u.clustered_elongation, 2) AS clustered_elongation, r.rule_pattern_class, l.reviewed_pattern
  FROM unrounded u JOIN rule_classes r ON u.wafer_id = r.wafer_id LEFT JOIN labels l ON u.wafer_id = l.wafer_id
)"""

CTE_RADIAL_SECTOR = """
radial AS (
  SELECT wafer_id,
""" + ",\n".join(
    f"    avg(CASE WHEN least(9, CAST(floor(r_norm * 10) AS INTEGER)) = {i} "
    f"THEN CASE WHEN pass_flag THEN 0.0 ELSE 1.0 END END) AS radial_fr_{i}" for i in range(10)) + """
  FROM dies_map WHERE r_norm IS NOT NULL GROUP BY wafer_id
),
sector_cells AS (
  SELECT wafer_id,
         CASE WHEN r_norm >= 0.35 AND r_norm < 0.65 THEN 0 WHEN r_norm >= 0.65 AND r_norm < 0.82 THEN 1
              WHEN r_norm >= 0.82 AND r_norm < 1.01 THEN 2 END AS sring,
         least(7, CAST(floor((theta + pi()) / (pi() / 4)) AS INTEGER)) AS sector,
         avg(CASE WHEN pass_flag THEN 0.0 ELSE 1.0 END) AS rate
  FROM dies_map GROUP BY 1, 2, 3 HAVING sring IS NOT NULL
),
sector_ranked AS (
  SELECT wafer_id, sring, rate,
         row_number() OVER (PARTITION BY wafer_id, sring ORDER BY rate DESC) - 1 AS rk,
         sum(rate) OVER (PARTITION BY wafer_id, sring) AS total,
         max(rate) OVER (PARTITION BY wafer_id, sring) AS top
  FROM sector_cells
),
sectors AS (
  SELECT wafer_id,
""" + ",\n".join(
    f"    CASE WHEN count_if(sring = {i}) > 0 THEN coalesce(max(CASE WHEN sring = {i} AND rk = {j} THEN rate END), 0.0) END"
    f" AS ring{i}_sector_rank{j}" + (
        f",\n    max(CASE WHEN sring = {i} THEN top / greatest(total / 8.0, 0.001) END) AS ring{i}_peak_ratio"
        if j == 7 else "")
    for i in range(3) for j in range(8)) + """
  FROM sector_ranked GROUP BY wafer_id
)"""

CTE_BLOBS = """
fail_cells AS (SELECT DISTINCT wafer_id, die_x, die_y FROM dies_map WHERE NOT pass_flag),
touch AS (
  SELECT a.wafer_id, a.die_x AS ax, a.die_y AS ay, b.die_x AS bx, b.die_y AS by_
  FROM fail_cells a JOIN fail_cells b ON a.wafer_id = b.wafer_id
   AND abs(a.die_x - b.die_x) <= 1 AND abs(a.die_y - b.die_y) <= 1
)"""

BLOBS_RECURSIVE = """
WITH RECURSIVE {ctes},
reach_all(wafer_id, ax, ay, bx, by_) AS (
  SELECT wafer_id, ax, ay, bx, by_ FROM touch
  UNION
  SELECT r.wafer_id, r.ax, r.ay, t.bx, t.by_ FROM reach_all r
  JOIN touch t ON r.wafer_id = t.wafer_id AND r.bx = t.ax AND r.by_ = t.ay
),
blob_anchor AS (
  SELECT wafer_id, ax AS die_x, ay AS die_y, min(bx * 100000 + by_) AS anchor FROM reach_all GROUP BY 1, 2, 3
),
blobs AS (
  SELECT wafer_id, die_x, die_y, CAST(anchor // 100000 AS INTEGER) AS blob_x, CAST(anchor % 100000 AS INTEGER) AS blob_y,
         CAST(count(*) OVER (PARTITION BY wafer_id, anchor) AS BIGINT) AS blob_size
  FROM blob_anchor
)
"""

_GEO = (CTE_CLEAN_DIES, CTE_SESSIONS)

WAFER_SORT_SESSIONS = with_ctes(*_GEO) + "SELECT * FROM sessions"

WAFER_MAP_DIES = with_ctes(*_GEO) + "SELECT * FROM dies_map"

WAFER_ZONE_FEATURES = with_ctes(*_GEO, CTE_ZONES) + "SELECT * FROM zones"

RING_SECTOR_DISPERSION = with_ctes(*_GEO, CTE_ZONES) + "SELECT * FROM chi2"

CLUSTERED_FAIL_DIES = with_ctes(*_GEO, CTE_ZONES) + "SELECT * FROM clustered"

CLUSTER_SHAPE_FEATURES = with_ctes(*_GEO, CTE_ZONES) + "SELECT * FROM shape"

RULE_PATTERN_CLASS = with_ctes(*_GEO, CTE_ZONES) + "SELECT * FROM rule_classes"

WAFER_SPATIAL_FEATURES = with_ctes(*_GEO, CTE_ZONES) + "SELECT * FROM spatial"

RADIAL_PROFILE = with_ctes(*_GEO, CTE_RADIAL_SECTOR) + "SELECT * FROM radial"

SECTOR_RANK_FEATURES = with_ctes(*_GEO, CTE_RADIAL_SECTOR) + "SELECT * FROM sectors"

FAIL_BLOBS = BLOBS_RECURSIVE.format(ctes=",".join((*_GEO, CTE_BLOBS))) + "SELECT * FROM blobs"

CTE_PATTERNS = """
patterns AS (
  SELECT s.wafer_id, s.lot_id, s.site, s.product, s.foundry, s.tester_id, s.probe_card_id, s.handler_id,
         s.program_version, s.sort_start, s.sort_date, s.week_start, s.dies_tested, s.dies_pass,
         s.dies_retested, s.wafer_yield, f.rule_pattern_class AS pattern_class,
         CASE WHEN f.rule_pattern_class IN ('Edge-Ring', 'Edge-Loc')
                THEN 'Probe contact / edge process (planarity, bevel etch)'
              WHEN f.rule_pattern_class = 'Center' THEN 'Center process non-uniformity (CMP, implant, deposition)'
              WHEN f.rule_pattern_class = 'Donut' THEN 'Radial process ring (spin coat, thermal)'
              WHEN f.rule_pattern_class = 'Scratch' THEN 'Mechanical handling scratch'
              WHEN f.rule_pattern_class = 'Loc' THEN 'Localized defect cluster (particle, reticle)'
              WHEN f.rule_pattern_class = 'Random' THEN 'Elevated random defectivity'
              WHEN f.rule_pattern_class = 'Near-full' THEN 'Gross wafer failure'
              ELSE 'No systematic pattern' END AS likely_cause,
         1.0 AS pattern_confidence, f.spatial_chi2_ratio AS anomaly_score,
         coalesce(f.spatial_chi2_ratio >= 3.0, false) AS is_anomalous,
         f.rule_pattern_class, f.fail_rate, f.edge_fail_rate, f.spatial_chi2_ratio, f.n_clustered_fail,
         f.reviewed_pattern
  FROM sessions s JOIN spatial f ON s.wafer_id = f.wafer_id
)"""

_PAT = (*_GEO, CTE_ZONES, CTE_PATTERNS)

WAFER_PATTERNS = with_ctes(*_PAT) + "SELECT * FROM patterns"

PATTERN_WEEKLY = with_ctes(*_PAT) + """
SELECT week_start, site, product, pattern_class, CAST(count(*) AS BIGINT) AS wafer_count,
       CAST(count_if(is_anomalous) AS BIGINT) AS anomalous_wafer_count,
       round(avg(wafer_yield), 4) AS avg_wafer_yield,
       CAST(sum(dies_tested - dies_pass) AS BIGINT) AS dies_failed
FROM patterns GROUP BY 1, 2, 3, 4"""

PATTERN_SUMMARY = with_ctes(*_PAT) + """
SELECT pattern_class, CAST(count(*) AS BIGINT) AS wafers, CAST(count_if(is_anomalous) AS BIGINT) AS anomalous,
       round(avg(pattern_confidence), 4) AS avg_confidence, round(avg(anomaly_score), 4) AS avg_anomaly_score,
       round(avg(wafer_yield), 4) AS avg_yield
FROM patterns GROUP BY 1"""

WAFERS_BY_PATTERN_CLASS = with_ctes(*_PAT) + """
SELECT pattern_class, CAST(count(*) AS BIGINT) AS wafers, round(avg(wafer_yield), 4) AS avg_wafer_yield
FROM patterns GROUP BY 1"""

EDGE_RING_ROOT_CAUSE = with_ctes(*_PAT) + """
SELECT tester_id, probe_card_id, CAST(count(*) AS BIGINT) AS wafers
FROM patterns WHERE pattern_class = 'Edge-Ring' GROUP BY 1, 2
ORDER BY wafers DESC, tester_id, probe_card_id"""

FPY_BY_SITE = with_ctes(CTE_CLEAN_DIES, CTE_KPIS) + """
SELECT site, round(sum(dies_pass_fp) / sum(dies_tested), 4) AS fpy,
       round(sum(retest_rate * dies_tested) / sum(dies_tested), 4) AS retest_rate,
       CAST(sum(dies_tested) AS BIGINT) AS dies_tested
FROM kpis GROUP BY site"""

UPH_BY_SITE = with_ctes(CTE_CLEAN_DIES, CTE_THROUGHPUT) + """
SELECT site, round(avg(avg_units_per_hour), 2) AS avg_uph FROM throughput GROUP BY site"""
