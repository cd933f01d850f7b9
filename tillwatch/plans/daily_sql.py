"""DuckDB SQL equivalents of the queries in ``daily``."""

from tillwatch.plans.shared_sql import (
    ACTIVE_DAYS,
    RUN_AT,
    divide_half_up,
    build_daily_summaries_sql,
)

_TREND_COLUMNS = """report_date, total_transactions, transactions_with_leakage, leakage_percentage,
    total_leakage_amount, total_findings"""

_DATE_RANGE = f"""(
    SELECT unnest(generate_series(min(report_date), max(report_date), INTERVAL 1 DAY))::DATE
               AS report_date
    FROM {ACTIVE_DAYS})"""


def _last_n_days_sql(num_days: int) -> str:
    return f"(SELECT {RUN_AT}::DATE - 1 - range::INTEGER AS report_date FROM range({num_days}))"


DAILY_REPORT_JOB = f"""
SELECT report_date, strftime(report_date, '%A, %B %-d, %Y') AS display_date, * EXCLUDE (report_date)
FROM {build_daily_summaries_sql(_last_n_days_sql(1))}
"""

DAILY_SUMMARY_BACKFILL = f"""
SELECT *, true AS recomputed FROM {build_daily_summaries_sql(_DATE_RANGE)}
UNION ALL BY NAME
SELECT * EXCLUDE (id, created_at), false AS recomputed
FROM daily_leakage_summary ANTI JOIN {_DATE_RANGE} USING (report_date)
"""

RECENT_DAILY_STATS = f"""
SELECT {_TREND_COLUMNS} FROM ({DAILY_SUMMARY_BACKFILL})
WHERE {RUN_AT}::DATE - report_date <= 30 ORDER BY report_date DESC
"""

DAILY_LEAKAGE_BY_TYPE = """
SELECT created_at::DATE AS report_date,
       CASE leakage_type WHEN '' THEN 'unknown' ELSE leakage_type END AS leakage_type,
       count(*) AS finding_count, sum(leakage_amount)::DECIMAL(18,2) AS leakage_amount
FROM leakage_findings WHERE created_at IS NOT NULL GROUP BY 1, 2
"""

DAILY_TOP_SELLERS = """
SELECT report_date,
       (row_number() OVER (PARTITION BY report_date ORDER BY amount DESC, seller_id))::INTEGER
           AS seller_rank,
       seller_id, sales AS leaking_transactions, amount::DECIMAL(18,2) AS leakage_amount
FROM (SELECT created_at::DATE AS report_date, seller_id, count(*) AS sales,
             sum(coalesce(leakage_amount, 0)) AS amount
      FROM stored_transactions WHERE has_leakage AND created_at IS NOT NULL GROUP BY 1, 2)
QUALIFY seller_rank <= 5
"""

LEAKAGE_TREND = f"SELECT {_TREND_COLUMNS} FROM {build_daily_summaries_sql(_last_n_days_sql(30))} ORDER BY report_date"

WEEKLY_SUMMARIES = f"""
SELECT report_date, total_transactions, transactions_with_leakage,
       concat(leakage_percentage, '%') AS leakage_pct,
       concat('$', total_leakage_amount) AS total_leakage,
       total_findings, critical_findings, high_findings, top_leakage_category
FROM {build_daily_summaries_sql(_last_n_days_sql(7))} ORDER BY report_date DESC
"""

TRANSACTIONS_PER_DAY = """
SELECT created_at::DATE AS sale_date, count(*) AS total_transactions
FROM stored_transactions GROUP BY 1 ORDER BY 1 DESC NULLS LAST
"""

HOURLY_THROUGHPUT = f"""
SELECT time_bucket(INTERVAL 1 HOUR, created_at) AS hour_start, count(*) AS transactions_processed,
       count(*) FILTER (has_leakage) AS with_leakage,
       {divide_half_up("sum(delay)", "count(*) * 1000000", 2, "DECIMAL(18,2)")} AS avg_processing_seconds
FROM (SELECT *, epoch_us(processed_at) - epoch_us(created_at) AS delay FROM stored_transactions)
WHERE delay IS NOT NULL AND created_at >= {RUN_AT}::DATE GROUP BY 1 ORDER BY 1 DESC
"""

STORED_SUMMARY_REPORT = f"""
SELECT {_TREND_COLUMNS}, critical_findings, high_findings, top_leakage_category,
       leakage_percentage || '%' AS leakage_pct, '$' || total_leakage_amount AS total_leakage,
       {RUN_AT}::DATE - report_date <= 7 AS in_last_7_days,
       {RUN_AT}::DATE - report_date <= 30 AS in_last_30_days
FROM daily_leakage_summary ORDER BY report_date DESC
"""

REMOVE_DAILY_SUMMARY = (
    f"FROM daily_leakage_summary WHERE report_date != {RUN_AT}::DATE - 1"
)
