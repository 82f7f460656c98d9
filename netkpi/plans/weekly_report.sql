-- Weekly KPI report as one statement. Every report constant is a named parameter:
--   :period_start, :period_end  complaint period [start, end), as 'yyyy-MM-dd HH:mm:ss' text
--   :cities                     array of report cities
--   :technologies               array of report generations
--   :optimization, :non_network, :operation   arrays of feedback labels per network class
--   :generations                map of raw technology labels to radio generations
--   :first_week                 first report week key, compared as text
--   :first_day                  first day whose week key is at least :first_week, as
--                               'yyyy-MM-dd HH:mm:ss'; bounds the fact scans so that older
--                               history is skipped (it cannot reach a report row)
-- The week key is the calendar year and a Monday-based week 00-53 (week 01 is the first
-- week with four or more days in the year).
WITH complaint_rows AS (
  SELECT
    concat(
      CAST(year(c.opened_at) AS STRING),
      lpad(CAST(CASE
        WHEN month(c.opened_at) = 1 AND weekofyear(c.opened_at) >= 52 THEN 0
        WHEN month(c.opened_at) = 12 AND weekofyear(c.opened_at) = 1 THEN 53
        ELSE weekofyear(c.opened_at) END AS STRING), 2, '0')) AS yearweek,
    c.site_id,
    coalesce(try_element_at(:generations, c.technology), 'Unknown') AS technology,
    CASE
      WHEN array_contains(:optimization, c.feedback) THEN 'Optimization'
      WHEN array_contains(:non_network, c.feedback) THEN 'Non Network'
      WHEN array_contains(:operation, c.feedback) THEN 'Operation'
      ELSE 'Unknown'
    END AS network_indicator
  FROM complaints c
  WHERE c.opened_at >= CAST(:period_start AS TIMESTAMP_NTZ)
    AND c.opened_at < CAST(:period_end AS TIMESTAMP_NTZ)
    AND c.opened_at >= CAST(:first_day AS TIMESTAMP_NTZ)
),
network_complaint_counts AS (
  SELECT r.yearweek, s.city, r.technology, count(*) AS complaint_count
  FROM complaint_rows r
  JOIN sites s ON s.site_id = r.site_id
  WHERE r.network_indicator IN ('Optimization', 'Operation') AND r.technology <> 'Unknown'
    AND array_contains(:cities, s.city)
  GROUP BY r.yearweek, s.city, r.technology
),
fault_type_counts AS (
  SELECT
    concat(
      CAST(year(o.started_at) AS STRING),
      lpad(CAST(CASE
        WHEN month(o.started_at) = 1 AND weekofyear(o.started_at) >= 52 THEN 0
        WHEN month(o.started_at) = 12 AND weekofyear(o.started_at) = 1 THEN 53
        ELSE weekofyear(o.started_at) END AS STRING), 2, '0')) AS yearweek,
    o.city,
    o.technology,
    count_if(o.fault_type = 'Client/Far End') AS client_far_end_faults,
    count_if(o.fault_type = 'Decomissioned') AS decommissioned_faults,
    count_if(o.fault_type = 'Environment') AS environment_faults,
    count_if(o.fault_type = 'Hardware') AS hardware_faults,
    count_if(o.fault_type = 'ISP') AS isp_faults,
    count_if(o.fault_type = 'Link') AS link_faults,
    count_if(o.fault_type = 'Management Loss') AS mgmt_loss_faults,
    count_if(o.fault_type = 'MDT Violation') AS mdt_violation_faults,
    count_if(o.fault_type = 'OSP') AS osp_faults,
    count_if(o.fault_type = 'Performance') AS performance_faults,
    count_if(o.fault_type = 'Power') AS power_faults,
    count_if(o.fault_type = 'Power Failure') AS power_failure_faults,
    count_if(o.fault_type = 'Software') AS software_faults
  FROM outages o
  WHERE array_contains(:cities, o.city) AND array_contains(:technologies, o.technology)
    AND o.started_at >= CAST(:first_day AS TIMESTAMP_NTZ)
  GROUP BY 1, o.city, o.technology
)
-- Both summaries hold at most one row per (week, report city, generation): broadcast them.
SELECT /*+ BROADCAST(ncc, ftc) */
  sp.yearweek,
  sp.technology,
  sp.city,
  sp.availability_pct,
  sp.site_unavail_hours,
  sp.cell_unavail_hours,
  coalesce(sp.site_count, 0) AS site_count,
  coalesce(ncc.complaint_count, 0) AS complaint_count,
  coalesce(ftc.client_far_end_faults, 0) AS client_far_end_faults,
  coalesce(ftc.decommissioned_faults, 0) AS decommissioned_faults,
  coalesce(ftc.environment_faults, 0) AS environment_faults,
  coalesce(ftc.hardware_faults, 0) AS hardware_faults,
  coalesce(ftc.isp_faults, 0) AS isp_faults,
  coalesce(ftc.link_faults, 0) AS link_faults,
  coalesce(ftc.mgmt_loss_faults, 0) AS mgmt_loss_faults,
  coalesce(ftc.mdt_violation_faults, 0) AS mdt_violation_faults,
  coalesce(ftc.osp_faults, 0) AS osp_faults,
  coalesce(ftc.performance_faults, 0) AS performance_faults,
  coalesce(ftc.power_faults, 0) + coalesce(ftc.power_failure_faults, 0) AS power_faults,
  coalesce(ftc.software_faults, 0) AS software_faults
FROM availability sp
LEFT JOIN network_complaint_counts ncc
  ON sp.yearweek = ncc.yearweek AND sp.city = ncc.city AND sp.technology = ncc.technology
LEFT JOIN fault_type_counts ftc
  ON sp.yearweek = ftc.yearweek AND sp.city = ftc.city AND sp.technology = ftc.technology
WHERE array_contains(:technologies, sp.technology) AND sp.yearweek >= :first_week
ORDER BY sp.yearweek, sp.city, sp.technology
