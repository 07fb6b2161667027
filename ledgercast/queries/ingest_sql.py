"""DuckDB SQL for the ingest queries that don't require parsing a workbook."""

from ledgercast.queries.shared_sql import (
    ZERO_FILL_TEMPLATE,
    HAS_CODES,
    IS_DETAIL,
    NAN_AS_NULL,
    LATEST_DETAIL_LINES,
    IS_VALID_REPORT_PATH,
    PATH_COLUMNS,
    PERIOD_MONTH,
    SERIES_KEY,
    SUM_TEMPLATE,
    render_each,
)
from ledgercast.schema import (
    LEDGER_TEXT_COLUMNS,
    MEASURES,
    REPORT_TEXT_COLUMNS,
    TARGETS,
)

FILE_CATALOG = f"""
SELECT file_path, {PATH_COLUMNS}, 'pl_data_' || lower(report_type) AS table_name,
       length(content) // 2 AS size_bytes,
       nullif(first(file_path) OVER (PARTITION BY content ORDER BY uploaded_at, file_path), file_path) AS copy_of
FROM (SELECT file_path, uploaded_at, hex(workbook) AS content FROM report_workbooks)
"""

DATASET_VERSIONS = f"""
WITH versions AS (
    SELECT 1 AS dataset_version, * FROM report_lines WHERE uploaded_at < TIMESTAMPTZ '2020-01-01 00:00:00+00'
    UNION ALL
    SELECT 2, * FROM report_lines
), newest AS (
    SELECT *, {PATH_COLUMNS} FROM versions
    QUALIFY uploaded_at = max(uploaded_at) OVER (PARTITION BY dataset_version, file_path)
)
SELECT dataset_version, country, report_type, count(DISTINCT file_path) AS n_files, count(*) AS n_lines,
       {render_each(SUM_TEMPLATE, TARGETS)}
FROM newest WHERE {IS_VALID_REPORT_PATH} AND {IS_DETAIL} GROUP BY ALL
"""

PREPARED_PANEL = f"""
SELECT {SERIES_KEY}, month_start, {render_each(SUM_TEMPLATE, MEASURES)}
FROM {LATEST_DETAIL_LINES}
WHERE report_type = 'Actuals' AND month_start IS NOT NULL AND {HAS_CODES}
GROUP BY ALL
"""

_FIELD_PATTERN = """("([^"]|"")*"|[^,"]*)"""
_NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|nan|"
_TEXT_FIELDS = ", ".join(
    f"nullif(f[{index}], '') AS {name}"
    for index, name in enumerate(REPORT_TEXT_COLUMNS, start=4)
)
_NUMBER_FIELDS = ", ".join(
    f"nullif(try_cast(f[{index}] AS DOUBLE), 'NaN') AS {name}"
    for index, name in enumerate(MEASURES, start=12)
)

CSV_RECORDS = f"""
SELECT file_path, line_no, try_cast(f[1] AS BIGINT) AS row_index, try_cast(f[2] AS INT) AS report_year,
       try_cast(f[3] AS INT) AS report_month, {_TEXT_FIELDS}, {_NUMBER_FIELDS}
FROM (
    SELECT *, [if(x LIKE '"%', replace(x[2:-2], '""', '"'), x)
               FOR x IN regexp_extract_all(line_text || ',', '{_FIELD_PATTERN},', 1)] AS f
    FROM csv_lines WHERE regexp_full_match(line_text, '{_FIELD_PATTERN}(,{_FIELD_PATTERN})*')
)
WHERE len(f) = 52
  AND list_bool_and([regexp_full_match(x, '([+-]?[0-9]+)?') FOR x IN f[1:3]])
  AND list_bool_and([regexp_full_match(x, '{_NUMBER_PATTERN}') FOR x IN f[12:]])
"""

MALFORMED_CSV_LINES = f"""
FROM csv_lines ANTI JOIN ({CSV_RECORDS}) USING (file_path, line_no)
WHERE line_text <> '' AND NOT starts_with(line_text, ',year,month,')
"""

FIRST_CSV_RECORDS = f"FROM ({CSV_RECORDS}) QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY line_no) <= 3"

CSV_PANEL = f"""
SELECT country, report_type, ship_to_party, material, make_date(report_year, report_month, 1) AS month_start,
       count(*) AS n_lines, {render_each(SUM_TEMPLATE, MEASURES)}
FROM (SELECT *, {PATH_COLUMNS} FROM ({CSV_RECORDS}))
WHERE {IS_VALID_REPORT_PATH} AND {HAS_CODES} AND report_month BETWEEN 1 AND 12 AND report_year BETWEEN 1000 AND 9999
GROUP BY ALL
"""

PERIOD_REPAIRS = f"""
WITH periods AS (
    SELECT coalesce(fiscal_year_period, '0') AS fiscal_year_period, count(*) AS n_lines
    FROM report_lines GROUP BY 1
), parsed AS (
    SELECT *, {PERIOD_MONTH} AS month_start,
           CASE WHEN month_start IS NOT NULL THEN split_part(fiscal_year_period, '.', 2)::INT END AS written
    FROM periods
)
SELECT fiscal_year_period, n_lines, month_start, strftime(month_start, '%Y%m01') AS file_date,
       strftime(month_start, '%Y%m') AS year_month, if(written < 2016, written * 10, written) AS multiplied_year,
       multiplied_year = year(month_start) AS repairs_agree
FROM parsed
"""

_TOTAL_DIFFERENCE = f"sum(if({IS_DETAIL}, {ZERO_FILL_TEMPLATE}, 0)) - sum(if({IS_DETAIL}, 0, {ZERO_FILL_TEMPLATE}))"
_NAME_IF_MISMATCHED = f"if(abs({_TOTAL_DIFFERENCE}) > 0.005, '{{0}}', NULL)"

TOTAL_LINE_CHECK = f"""
WITH deliveries AS (
    SELECT file_path, uploaded_at, count(*) FILTER ({IS_DETAIL}) AS n_detail_lines,
           count(*) FILTER (company_code = 'Result') AS n_total_lines, [{render_each(_NAME_IF_MISMATCHED, MEASURES)}] AS names
    FROM report_lines GROUP BY file_path, uploaded_at
), judged AS (
    SELECT *, if(n_total_lines > 0, [x FOR x IN names IF x IS NOT NULL], NULL) AS wrong FROM deliveries
)
SELECT file_path, uploaded_at, n_detail_lines, n_total_lines, len(wrong)::INT AS n_measures_off,
       wrong[1] AS first_measure_off,
       CASE WHEN wrong IS NULL THEN 'no_total' WHEN len(wrong) = 0 THEN 'ok' ELSE 'mismatch' END AS check_status
FROM judged
"""

REPEATED_LOADS = f"""
WITH lines AS (
    SELECT country, {render_each("{0}", LEDGER_TEXT_COLUMNS)}, {NAN_AS_NULL}, loaded_at FROM pl_actuals
), copies AS (
    SELECT *, row_number() OVER (PARTITION BY country, {render_each("{0}", (*LEDGER_TEXT_COLUMNS, *MEASURES))}) AS copy_no FROM lines
)
SELECT country, file_name, count(DISTINCT loaded_at) AS n_loads, min(loaded_at) AS first_loaded_at,
       max(loaded_at) AS last_loaded_at, count(*) AS n_rows, count(*) FILTER (copy_no = 1) AS n_distinct_lines,
       coalesce(sum(n3p_net_revenue) FILTER (copy_no > 1), 0) AS excess_revenue
FROM copies GROUP BY ALL
"""

RESTATEMENTS = f"""
WITH steps AS (
    SELECT *, lag(uploaded_at) OVER (PARTITION BY file_path ORDER BY uploaded_at) AS previous_uploaded_at
    FROM (SELECT DISTINCT file_path, uploaded_at FROM report_lines)
    QUALIFY previous_uploaded_at IS NOT NULL
), sums AS (
    UNPIVOT (
        SELECT file_path, uploaded_at AS summed_at, coalesce(ship_to_party, '0') AS ship_to_party,
               coalesce(material, '0') AS material, {render_each(SUM_TEMPLATE, TARGETS)}
        FROM report_lines WHERE {IS_DETAIL} GROUP BY 1, 2, 3, 4
    ) ON {render_each("{0}", TARGETS)} INTO NAME measure_name VALUE amount
), earlier AS (
    FROM steps JOIN sums USING (file_path) WHERE summed_at = previous_uploaded_at
), later AS (
    FROM steps JOIN sums USING (file_path) WHERE summed_at = uploaded_at
)
SELECT file_path, uploaded_at, ship_to_party, material, measure_name, previous_uploaded_at,
       CASE WHEN earlier.amount IS NULL THEN 'added' WHEN later.amount IS NULL THEN 'removed' ELSE 'changed' END
           AS change_kind,
       earlier.amount AS old_value, later.amount AS new_value
FROM earlier FULL JOIN later
    USING (file_path, uploaded_at, previous_uploaded_at, ship_to_party, material, measure_name)
WHERE coalesce(abs(earlier.amount - later.amount) > 0.005, true)
"""

SPELLING_VARIANTS = """
WITH spellings AS (
    SELECT country, code_kind, code, ltrim(upper(trim(code, ' ')), '0') AS plain, count(*) AS n_lines,
           coalesce(sum(n3p_net_revenue) FILTER (NOT isnan(n3p_net_revenue)), 0) AS revenue
    FROM (UNPIVOT (SELECT country, n3p_net_revenue, ship_to_party AS customer, material FROM pl_actuals)
          ON customer, material INTO NAME code_kind VALUE code)
    GROUP BY ALL
), usual AS (
    SELECT country, code_kind, plain, first(code ORDER BY n_lines DESC, code) AS usual_code FROM spellings GROUP BY ALL
)
SELECT country, code_kind, code, usual_code, n_lines, revenue
FROM spellings JOIN usual USING (country, code_kind, plain) WHERE code <> usual_code
"""
