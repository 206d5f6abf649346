"""Plain SQL (DuckDB dialect) stating what each exchange-rate job returns.

Tests run these over the same tables and compare them with the Spark jobs.
They are written in the most direct form (real joins, brute-force ranking),
independent of how the Spark plans compute the same thing.
"""

from __future__ import annotations

from ratebook.plans.sql_text import mean, reciprocal

_SD = "source_destination_exchrate"
_DS = "destination_source_exchrate"
_MEANS = ["source_destination_month_avg", "destination_source_month_avg",
          "source_destination_year_avg", "destination_source_year_avg"]
_COLS = ["conversion_date", "source_currency_key", "destination_currency_key", _SD, _DS, *_MEANS,
         "exchgrates_source"]
_KEYS = "conversion_date, source_currency_key, destination_currency_key"


def _cols(prefix: str = "") -> str:
    return ", ".join(f"{prefix}{c}" for c in _COLS)


def _exact_product(a: str, b: str) -> str:
    """a x b for DECIMAL(27,18) values, exact, rounded to 18 places."""
    ai, bi = f"CAST(floor({a}) AS DECIMAL(18,0))", f"CAST(floor({b}) AS DECIMAL(18,0))"
    af, bf = f"CAST({a} - floor({a}) AS DECIMAL(18,18))", f"CAST({b} - floor({b}) AS DECIMAL(18,18))"
    parts = [f"{ai} * {bi}", f"{ai} * {bf}", f"{af} * {bi}", f"{af} * {bf}"]
    return "(" + " + ".join(f"CAST({p} AS DECIMAL(38,18))" for p in parts) + ")"


# Feed plus mirrors, greatest direct rate per (pair, date).
_QUOTES = f"""
quote_rows AS (
    SELECT source_currency_key AS s, destination_currency_key AS t, conversion_date AS d,
           {_SD} AS r
    FROM currency_conversion_f
    UNION ALL
    SELECT destination_currency_key, source_currency_key, conversion_date, {reciprocal(_SD)}
    FROM currency_conversion_f
),
quotes AS (SELECT s, t, d, max(r) AS r FROM quote_rows GROUP BY s, t, d)"""

NEAREST_RATE_CONVERSION_SQL = f"""
WITH {_QUOTES},
ranked AS (
    SELECT c.request_id, q.d, q.r,
           row_number() OVER (PARTITION BY c.request_id
                              ORDER BY abs(datediff('day', q.d, c.date)), q.d) AS rn
    FROM conversion_requests c
    JOIN quotes q ON q.s = c.source_currency AND q.t = c.destination_currency
    WHERE c.amount IS NOT NULL AND c.date IS NOT NULL
)
SELECT c.request_id, r.d AS quote_date,
       CAST(c.amount * r.r AS DECIMAL(38,18)) AS converted_amount
FROM conversion_requests c
LEFT JOIN ranked r ON r.request_id = c.request_id AND r.rn = 1
"""

CONVERSION_STALENESS_SQL = f"""
WITH {_QUOTES},
req AS (
    SELECT * FROM conversion_requests
    WHERE date IS NOT NULL AND source_currency IS NOT NULL AND destination_currency IS NOT NULL
),
ranked AS (
    SELECT r.request_id, q.d,
           row_number() OVER (PARTITION BY r.request_id
                              ORDER BY abs(datediff('day', q.d, r.date)), q.d) AS rn
    FROM req r JOIN quotes q ON q.s = r.source_currency AND q.t = r.destination_currency
),
chosen AS (SELECT request_id, d FROM ranked WHERE rn = 1)
SELECT r.source_currency, r.destination_currency,
       count(*) AS requests,
       count(c.d) AS converted,
       count(*) FILTER (WHERE c.d = r.date) AS exact_day,
       CAST(avg(abs(datediff('day', c.d, r.date))) AS DOUBLE) AS mean_distance_days,
       CAST(max(abs(datediff('day', c.d, r.date))) AS INTEGER) AS max_distance_days
FROM req r LEFT JOIN chosen c USING (request_id)
GROUP BY r.source_currency, r.destination_currency
"""

REVERSED_PAIRS_SQL = f"""
SELECT {_cols()}, false AS mirrored FROM currency_conversion_f
UNION ALL
SELECT conversion_date, destination_currency_key, source_currency_key,
       {reciprocal(_SD)}, {reciprocal(_DS)}, {", ".join(_MEANS)}, exchgrates_source, true
FROM currency_conversion_f
"""

FILLED_INVERSE_SQL = f"""
SELECT conversion_date, source_currency_key, destination_currency_key, {_SD},
       CASE WHEN {_DS} IS NULL THEN {reciprocal(_SD)} ELSE {_DS} END AS {_DS},
       {", ".join(_MEANS)}, exchgrates_source
FROM currency_conversion_f
"""

ADDED_QUOTES_SQL = f"""
WITH latest AS (
    SELECT source_currency_key AS s, destination_currency_key AS t, max(conversion_date) AS d
    FROM currency_conversion_f GROUP BY 1, 2
),
latest_rate AS (
    SELECT l.s, l.t, max(f.{_SD}) FILTER (WHERE f.{_SD} <> 0) AS r
    FROM latest l JOIN currency_conversion_f f
      ON f.source_currency_key = l.s AND f.destination_currency_key = l.t
     AND f.conversion_date = l.d
    GROUP BY l.s, l.t
),
next_day AS (SELECT max(conversion_date) + 1 AS d FROM currency_conversion_f),
quotes AS (
    SELECT n.d, q.s, q.t, q.r FROM latest_rate q, next_day n WHERE q.r IS NOT NULL
)
SELECT {_cols()}, false AS added FROM currency_conversion_f
UNION ALL
SELECT d, s, t, CAST(r AS DECIMAL(27,18)), {reciprocal("r")},
       NULL, NULL, NULL, NULL, 'EXTERNAL_APP', true FROM quotes
UNION ALL
SELECT d, t, s, {reciprocal("r")}, CAST(r AS DECIMAL(27,18)),
       NULL, NULL, NULL, NULL, 'EXTERNAL_APP', true FROM quotes
"""


def _averaged(source: str, month: bool, year: bool) -> str:
    """Rows of ``source`` with the month and/or year means recomputed."""
    sd_m = "m.sd_m" if month else "f.source_destination_month_avg"
    ds_m = "m.ds_m" if month else "f.destination_source_month_avg"
    sd_y = "y.sd_y" if year else "f.source_destination_year_avg"
    ds_y = "y.ds_y" if year else "f.destination_source_year_avg"
    return f"""
WITH src AS ({source}),
m AS (
    SELECT source_currency_key AS s, destination_currency_key AS t,
           year(conversion_date) AS yy, month(conversion_date) AS mm,
           {mean(_SD)} AS sd_m, {mean(_DS)} AS ds_m
    FROM src GROUP BY 1, 2, 3, 4
),
y AS (
    SELECT source_currency_key AS s, destination_currency_key AS t, year(conversion_date) AS yy,
           {mean(_SD)} AS sd_y, {mean(_DS)} AS ds_y
    FROM src GROUP BY 1, 2, 3
)
SELECT f.conversion_date, f.source_currency_key, f.destination_currency_key, f.{_SD}, f.{_DS},
       {sd_m} AS source_destination_month_avg, {ds_m} AS destination_source_month_avg,
       {sd_y} AS source_destination_year_avg, {ds_y} AS destination_source_year_avg,
       f.exchgrates_source
FROM src f
JOIN m ON m.s = f.source_currency_key AND m.t = f.destination_currency_key
      AND m.yy = year(f.conversion_date) AND m.mm = month(f.conversion_date)
JOIN y ON y.s = f.source_currency_key AND y.t = f.destination_currency_key
      AND y.yy = year(f.conversion_date)
"""


_FEED = f"SELECT {_cols()} FROM currency_conversion_f"
MONTHLY_MEANS_SQL = _averaged(_FEED, month=True, year=False)
YEARLY_MEANS_SQL = _averaged(_FEED, month=False, year=True)
ALL_MEANS_SQL = _averaged(_FEED, month=True, year=True)

AUDITED_CONVERSION_SQL = f"""
WITH {_QUOTES}
SELECT f.conversion_date, f.source_currency_key, f.destination_currency_key,
       f.{_SD} AS stored_rate,
       CAST(100 * q.r AS DECIMAL(38,18)) AS converted,
       CAST(100 * f.{_SD} AS DECIMAL(38,18)) AS expected,
       (CAST(100 * q.r AS DECIMAL(38,18)) IS NOT DISTINCT FROM
        CAST(100 * f.{_SD} AS DECIMAL(38,18))) AS matches
FROM currency_conversion_f f
LEFT JOIN quotes q ON q.s = f.source_currency_key AND q.t = f.destination_currency_key
                  AND q.d = f.conversion_date
"""


def _audit(period: str, direction: str) -> str:
    rate = f"{direction}_exchrate"
    stored = f"{direction}_{period}_avg"
    month = "month(conversion_date)" if period == "month" else "CAST(NULL AS INTEGER)"
    group = "1, 2, 4, 5" if period == "month" else "1, 2, 4"
    rec = mean(rate)
    return f"""
SELECT source_currency_key, destination_currency_key, '{period}' AS period,
       year(conversion_date) AS year, {month} AS month, '{direction}' AS direction,
       {rec} AS recomputed_mean, min({stored}) AS stored_min, max({stored}) AS stored_max,
       (min({stored}) IS NOT DISTINCT FROM {rec}) AND (max({stored}) IS NOT DISTINCT FROM {rec})
           AS consistent
FROM currency_conversion_f GROUP BY {group}"""


AUDITED_MEANS_SQL = "\nUNION ALL\n".join(
    _audit(p, d) for p in ("month", "year") for d in ("source_destination", "destination_source"))

PAIR_COVERAGE_SQL = """
WITH days AS (
    SELECT source_currency_key AS s, destination_currency_key AS t, conversion_date AS d,
           lag(conversion_date) OVER (PARTITION BY source_currency_key, destination_currency_key
                                      ORDER BY conversion_date) AS prev
    FROM (SELECT DISTINCT source_currency_key, destination_currency_key, conversion_date
          FROM currency_conversion_f)
),
gaps AS (
    SELECT s, t, min(d) AS first_date, max(d) AS last_date, count(*) AS quoted_days,
           CAST(coalesce(max(datediff('day', prev, d)), 0) AS INTEGER) AS longest_gap_days
    FROM days GROUP BY s, t
),
counts AS (
    SELECT source_currency_key AS s, destination_currency_key AS t, count(*) AS rows,
           count(*) FILTER (WHERE source_destination_exchrate IS NULL) AS null_rates
    FROM currency_conversion_f GROUP BY 1, 2
)
SELECT g.s AS source_currency_key, g.t AS destination_currency_key, first_date, last_date,
       quoted_days, rows, null_rates, longest_gap_days
FROM gaps g JOIN counts c ON c.s = g.s AND c.t = g.t
"""

PERIOD_MEANS_SQL = f"""
SELECT source_currency_key, destination_currency_key,
       CAST(date_trunc('month', conversion_date) AS DATE) AS month,
       count(*) AS rows, {mean(_SD)} AS direct_mean, {mean(_DS)} AS inverse_mean
FROM currency_conversion_f GROUP BY 1, 2, 3
"""

RATES_WITH_CURRENCIES_SQL = f"""
SELECT f.conversion_date, f.source_currency_key, f.destination_currency_key, f.{_SD},
       s.currency_code AS source_code, s.currency_name AS source_name,
       d.currency_code AS destination_code, d.currency_name AS destination_name
FROM currency_conversion_f f
LEFT JOIN currency_d s ON s.currency_key = f.source_currency_key
LEFT JOIN currency_d d ON d.currency_key = f.destination_currency_key
"""

RATE_KEY_VIOLATIONS_SQL = f"""
WITH copies AS (SELECT {_cols()}, count(*) AS n FROM currency_conversion_f GROUP BY ALL)
SELECT {_KEYS}, sum(n)::BIGINT AS row_count, count(*) AS distinct_rows,
       count(DISTINCT {_SD}) AS distinct_rates
FROM copies GROUP BY {_KEYS} HAVING sum(n) > 1
"""

CURRENCY_FK_VIOLATIONS_SQL = f"""
WITH flagged AS (
    SELECT conversion_date, source_currency_key, destination_currency_key, {_SD},
           source_currency_key IS NOT NULL AND NOT EXISTS (
               SELECT 1 FROM currency_d c WHERE c.currency_key = f.source_currency_key) AS src_missing,
           destination_currency_key IS NOT NULL AND NOT EXISTS (
               SELECT 1 FROM currency_d c WHERE c.currency_key = f.destination_currency_key) AS dst_missing
    FROM currency_conversion_f f
)
SELECT conversion_date, source_currency_key, destination_currency_key, {_SD},
       CASE WHEN src_missing AND dst_missing THEN 'both'
            WHEN src_missing THEN 'source' ELSE 'destination' END AS missing_side
FROM flagged WHERE src_missing OR dst_missing
"""

REVERSE_CONFLICTS_SQL = """
SELECT DISTINCT f1.conversion_date, f1.source_currency_key AS a, f1.destination_currency_key AS b,
       'both_directions' AS kind,
       (SELECT count(*) FROM currency_conversion_f f3
        WHERE f3.conversion_date = f1.conversion_date
          AND ((f3.source_currency_key = f1.source_currency_key
                AND f3.destination_currency_key = f1.destination_currency_key)
            OR (f3.source_currency_key = f1.destination_currency_key
                AND f3.destination_currency_key = f1.source_currency_key))) AS rows
FROM currency_conversion_f f1
JOIN currency_conversion_f f2
  ON f2.conversion_date = f1.conversion_date
 AND f2.source_currency_key = f1.destination_currency_key
 AND f2.destination_currency_key = f1.source_currency_key
WHERE f1.source_currency_key < f1.destination_currency_key
UNION ALL
SELECT conversion_date, source_currency_key, source_currency_key, 'same_currency', count(*)
FROM currency_conversion_f WHERE source_currency_key = destination_currency_key
GROUP BY conversion_date, source_currency_key
"""

CURRENCY_VIOLATIONS_SQL = """
WITH c AS (
    SELECT *, count(*) OVER (PARTITION BY currency_key) AS key_rows,
           count(*) OVER (PARTITION BY currency_code) AS code_rows
    FROM currency_d
)
SELECT currency_key, currency_code, 'null_key' AS reason FROM c WHERE currency_key IS NULL
UNION ALL SELECT currency_key, currency_code, 'repeated_key' FROM c
    WHERE currency_key IS NOT NULL AND key_rows > 1
UNION ALL SELECT currency_key, currency_code, 'null_code' FROM c WHERE currency_code IS NULL
UNION ALL SELECT currency_key, currency_code, 'code_too_long' FROM c
    WHERE length(rtrim(currency_code)) > 3
UNION ALL SELECT currency_key, currency_code, 'repeated_code' FROM c
    WHERE currency_code IS NOT NULL AND code_rows > 1
UNION ALL SELECT currency_key, currency_code, 'name_too_long' FROM c
    WHERE length(rtrim(currency_name)) > 200
UNION ALL SELECT currency_key, currency_code, 'symbol_too_long' FROM c
    WHERE length(rtrim(currency_symbol)) > 4
"""

INVERSE_MISMATCH_SQL = f"""
SELECT conversion_date, source_currency_key, destination_currency_key, {_SD}, {_DS},
       {_exact_product(_SD, _DS)} AS product
FROM currency_conversion_f
WHERE {_SD} IS NOT NULL AND {_DS} IS NOT NULL
  AND abs({_exact_product(_SD, _DS)} - 1) > 0.000001
"""

_CHECKED_FEED = f"""
WITH d AS (SELECT DISTINCT {_cols()} FROM currency_conversion_f),
shared AS (SELECT {_KEYS} FROM d GROUP BY {_KEYS} HAVING count(*) > 1)
SELECT d.*,
       CASE WHEN d.conversion_date IS NULL OR d.source_currency_key IS NULL
                 OR d.destination_currency_key IS NULL THEN 'not_null'
            WHEN EXISTS (SELECT 1 FROM shared s WHERE s.conversion_date = d.conversion_date
                         AND s.source_currency_key = d.source_currency_key
                         AND s.destination_currency_key = d.destination_currency_key)
                 THEN 'duplicate_key'
            WHEN NOT EXISTS (SELECT 1 FROM currency_d c WHERE c.currency_key = d.source_currency_key)
              OR NOT EXISTS (SELECT 1 FROM currency_d c
                             WHERE c.currency_key = d.destination_currency_key)
                 THEN 'unknown_currency'
            WHEN length(rtrim(d.exchgrates_source)) > 255 THEN 'too_long'
       END AS reason
FROM d
"""

CHECKED_FEED_SQL = _CHECKED_FEED

_BUILT_ROWS = f"""
WITH checked AS ({_CHECKED_FEED}),
accepted AS (SELECT {_cols()} FROM checked WHERE reason IS NULL),
mirrors AS (
    SELECT a.conversion_date, a.destination_currency_key AS source_currency_key,
           a.source_currency_key AS destination_currency_key,
           {reciprocal("a." + _SD)} AS {_SD}, {reciprocal("a." + _DS)} AS {_DS},
           {", ".join("a." + m for m in _MEANS)}, a.exchgrates_source
    FROM accepted a
    WHERE a.source_currency_key <> a.destination_currency_key
      AND NOT EXISTS (SELECT 1 FROM accepted b WHERE b.conversion_date = a.conversion_date
                      AND b.source_currency_key = a.destination_currency_key
                      AND b.destination_currency_key = a.source_currency_key)
)
SELECT * FROM accepted UNION ALL SELECT * FROM mirrors
"""

BUILT_RATES_SQL = _averaged(_BUILT_ROWS, month=True, year=True)

LOOKUP_SQL = f"""
WITH l AS (
    SELECT *, (conversion_date IS NOT NULL AND source_currency_key IS NOT NULL
               AND destination_currency_key IS NOT NULL AND source_currency_key <> 0
               AND destination_currency_key <> 0) AS valid
    FROM rate_lookups
)
SELECT l.lookup_id,
       CASE WHEN NOT l.valid THEN 'invalid' WHEN f.conversion_date IS NOT NULL THEN 'ok'
            ELSE 'not_found' END AS status,
       f.{_SD}, f.{_DS}
FROM l LEFT JOIN currency_conversion_f f
  ON l.valid AND f.conversion_date = l.conversion_date
 AND f.source_currency_key = l.source_currency_key
 AND f.destination_currency_key = l.destination_currency_key
"""


def _field(name: str) -> str:
    return f"json_extract_string(payload, '$.{name}')"


def _present(name: str) -> str:
    return f"list_contains(json_keys(payload), '{name}')"


def _finite(name: str) -> str:
    v = _field(name)
    return (f"({v} IS NULL OR (TRY_CAST({v} AS DOUBLE) IS NOT NULL AND NOT isnan(TRY_CAST({v} AS DOUBLE))"
            f" AND NOT isinf(TRY_CAST({v} AS DOUBLE)) AND TRY_CAST({v} AS DECIMAL(27,18)) IS NOT NULL))")


def _int_field(name: str) -> str:
    v = _field(name)
    return f"(CASE WHEN regexp_full_match({v}, '[+-]?[0-9]+') THEN TRY_CAST({v} AS INTEGER) END)"


_DATE_TEXT = _field("conversion_date")
_SUBMISSIONS = f"""
parsed AS (
    SELECT submission_id, payload,
           coalesce(try(json_valid(payload)) AND try(json_type(payload)) = 'OBJECT', false) AS is_obj
    FROM rate_submissions
),
fields AS (
    SELECT submission_id, is_obj,
           CASE WHEN is_obj AND regexp_full_match({_DATE_TEXT}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                THEN TRY_CAST({_DATE_TEXT} AS DATE) END AS conversion_date,
           CASE WHEN is_obj THEN {_int_field("source_currency_key")} END AS source_currency_key,
           CASE WHEN is_obj THEN {_int_field("destination_currency_key")} END AS destination_currency_key,
           CASE WHEN is_obj THEN {" AND ".join(_finite(c) for c in [_SD, _DS, *_MEANS])} END AS numbers_ok,
           CASE WHEN is_obj THEN ({_present(_DS)} AND {_field(_DS)} IS NULL)
                              OR ({_present("exchgrates_source")} AND {_field("exchgrates_source")} IS NULL)
                END AS explicit_null,
           CASE WHEN is_obj THEN length(rtrim({_field("exchgrates_source")})) > 255 END AS too_long,
           {", ".join(f"CASE WHEN is_obj THEN TRY_CAST({_field(c)} AS DECIMAL(27,18)) END AS {c}"
                      for c in [_SD, _DS, *_MEANS])},
           CASE WHEN is_obj AND {_present("exchgrates_source")} THEN {_field("exchgrates_source")}
                ELSE 'EXTERNAL_API' END AS exchgrates_source
    FROM parsed
),
statuses AS (
    SELECT *,
           CASE WHEN NOT is_obj OR conversion_date IS NULL OR source_currency_key IS NULL
                     OR destination_currency_key IS NULL OR NOT coalesce(numbers_ok, false)
                     OR coalesce(explicit_null, false) OR coalesce(too_long, false)
                     THEN 'invalid'
                WHEN NOT EXISTS (SELECT 1 FROM currency_d c WHERE c.currency_key = source_currency_key)
                  OR NOT EXISTS (SELECT 1 FROM currency_d c
                                 WHERE c.currency_key = destination_currency_key)
                     THEN 'unknown_currency'
                WHEN EXISTS (SELECT 1 FROM currency_conversion_f f
                             WHERE f.conversion_date = fields.conversion_date
                               AND f.source_currency_key = fields.source_currency_key
                               AND f.destination_currency_key = fields.destination_currency_key)
                     THEN 'duplicate'
           END AS pre
    FROM fields
),
decided AS (
    SELECT *,
           coalesce(pre, CASE WHEN row_number() OVER (
                                  PARTITION BY pre IS NULL, {_KEYS} ORDER BY submission_id) = 1
                              THEN 'accepted' ELSE 'duplicate' END) AS status
    FROM statuses
),
log AS (
    SELECT submission_id, status,
           CASE WHEN status <> 'invalid' THEN conversion_date END AS conversion_date,
           CASE WHEN status <> 'invalid' THEN source_currency_key END AS source_currency_key,
           CASE WHEN status <> 'invalid' THEN destination_currency_key END AS destination_currency_key,
           CASE WHEN status = 'accepted' THEN {_SD} END AS {_SD},
           CASE WHEN status = 'accepted' THEN
                CASE WHEN {_SD} IS NOT NULL AND {_SD} <> 0 THEN {reciprocal(_SD)} ELSE {_DS} END
           END AS {_DS},
           CASE WHEN status = 'accepted' THEN exchgrates_source END AS exchgrates_source,
           {", ".join(_MEANS)}
    FROM decided
)"""

INGEST_LOG_SQL = f"""
WITH {_SUBMISSIONS}
SELECT submission_id, status, {_KEYS}, {_SD}, {_DS}, exchgrates_source FROM log
"""

REFRESHED_MEANS_SQL = _averaged(f"""
WITH {_SUBMISSIONS}
SELECT {_cols()} FROM currency_conversion_f
UNION ALL
SELECT {_cols()} FROM log WHERE status = 'accepted'""", month=True, year=True)

CHANGED_GROUPS_SQL = f"""
WITH {_SUBMISSIONS},
appended AS (
    SELECT source_currency_key AS s, destination_currency_key AS t, year(conversion_date) AS y,
           count(*) AS n
    FROM log WHERE status = 'accepted' GROUP BY ALL
)
SELECT s AS source_currency_key, t AS destination_currency_key, CAST(y AS INTEGER) AS year,
       count(f.conversion_date) AS base_rows, any_value(n) AS appended_rows,
       count(f.conversion_date) + any_value(n) AS rewritten_rows
FROM appended LEFT JOIN currency_conversion_f f
  ON f.source_currency_key = s AND f.destination_currency_key = t AND year(f.conversion_date) = y
GROUP BY s, t, y
"""
