"""DuckDB SQL stating what the staging jobs and reports return, used to test the Spark jobs.

The feed tables are expected as views under their own names. DuckDB divides decimals in floating
point, so conversions and means are computed on scaled integers and rounded half up explicitly.
Timestamps are produced in UTC with ``timezone('UTC', ...)``.
"""

from __future__ import annotations

_PLAIN_DECIMAL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"


def _converted(measure: str) -> str:
    """Measure divided by the rate, half up to four decimals, NULL on zero rate or overflow."""
    a = f"CAST(p.{measure} * 10000 AS HUGEINT)"
    b = "CAST(r.fx_rate * 1000 AS HUGEINT)"
    q = f"(sign({a}) * sign({b}) * ((2 * abs({a}) * 1000 + abs({b})) // (2 * abs({b}))))"
    return (
        f"CASE WHEN p.ccy = 'GBP' THEN p.{measure} "
        f"WHEN p.{measure} IS NULL OR r.fx_rate IS NULL OR r.fx_rate = 0 THEN NULL "
        f"WHEN abs({q}) > 9999999999 THEN NULL "
        f"ELSE CAST(CAST({q} AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(10,4)) END AS {measure}_converted"
    )


def _price(expr: str) -> str:
    t = f"trim({expr})"
    return f"CASE WHEN regexp_full_match({t}, '{_PLAIN_DECIMAL}') THEN TRY_CAST({t} AS DECIMAL(10,4)) END"


STAGED_FX_RATE_CTE = f"""
staged_fx_rate AS (
    SELECT CAST(try_strptime(trim(fx_date), '%Y-%m-%d') AS DATE) AS fx_date,
           split_part(ccy_pair, '/', 1) AS from_ccy,
           substr(ccy_pair, strpos(ccy_pair, '/') + 1) AS to_ccy,
           TRY_CAST(trim(fx_rate) AS DECIMAL(10,3)) AS fx_rate
    FROM fx_rate_feed
    WHERE regexp_full_match(trim(fx_date), '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
      AND try_strptime(trim(fx_date), '%Y-%m-%d') IS NOT NULL
      AND strpos(ccy_pair, '/') > 0
      AND length(split_part(ccy_pair, '/', 1)) BETWEEN 1 AND 3
      AND length(substr(ccy_pair, strpos(ccy_pair, '/') + 1)) BETWEEN 1 AND 3
      AND regexp_full_match(trim(fx_rate), '{_PLAIN_DECIMAL}')
      AND TRY_CAST(trim(fx_rate) AS DECIMAL(10,3)) IS NOT NULL
)"""

CLEAN_PRICE_CTE = f"""
clean_price AS (
    SELECT fininstrmgnlattrbts_id,
           CASE WHEN regexp_full_match(trd_dt, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                THEN CAST(try_strptime(trd_dt, '%Y-%m-%d') AS DATE) END AS trd_dt,
           ccy,
           {_price("replace(eod_price, '£', '')")} AS eod_price,
           {_price("day_high_price")} AS day_high_price,
           {_price("day_low_price")} AS day_low_price,
           received_at
    FROM price_feed
)"""

STAGED_CLOSING_PRICE_CTE = f"""
staged_closing_price AS (
    SELECT p.fininstrmgnlattrbts_id, p.trd_dt, p.ccy, p.eod_price, p.day_high_price, p.day_low_price,
           {_converted("eod_price")},
           {_converted("day_high_price")},
           {_converted("day_low_price")},
           r.fx_date IS NOT NULL AS matched
    FROM clean_price p LEFT JOIN staged_fx_rate r ON p.ccy = r.from_ccy AND p.trd_dt = r.fx_date
)"""

PRICES_WITH = f"WITH {STAGED_FX_RATE_CTE.strip()},\n{CLEAN_PRICE_CTE.strip()},\n{STAGED_CLOSING_PRICE_CTE.strip()}\n"
RATES_WITH = f"WITH {STAGED_FX_RATE_CTE.strip()}\n"

STAGED_FX_RATES_SQL = RATES_WITH + "SELECT fx_date, from_ccy, to_ccy, fx_rate FROM staged_fx_rate"

FX_REJECTS_SQL = f"""
SELECT * FROM (
SELECT fx_date, ccy_pair, fx_rate,
       list_filter([
           CASE WHEN NOT coalesce(regexp_full_match(trim(fx_date), '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
                      AND try_strptime(trim(fx_date), '%Y-%m-%d') IS NOT NULL, false) THEN 'bad_date' END,
           CASE WHEN NOT coalesce(strpos(ccy_pair, '/') > 0
                      AND length(split_part(ccy_pair, '/', 1)) BETWEEN 1 AND 3
                      AND length(substr(ccy_pair, strpos(ccy_pair, '/') + 1)) BETWEEN 1 AND 3, false) THEN 'bad_pair' END,
           CASE WHEN NOT coalesce(regexp_full_match(trim(fx_rate), '{_PLAIN_DECIMAL}')
                      AND TRY_CAST(trim(fx_rate) AS DECIMAL(10,3)) IS NOT NULL, false) THEN 'bad_rate' END
       ], lambda x: x IS NOT NULL) AS reasons
FROM fx_rate_feed
) WHERE len(reasons) > 0
"""

FX_DAILY_COUNT_SQL = RATES_WITH + """
SELECT strftime(fx_date, '%Y-%m-%d') AS day, count(*) AS rate_count FROM staged_fx_rate GROUP BY 1"""

FX_MONTH_CCY_COUNT_SQL = RATES_WITH + """
SELECT strftime(fx_date, '%Y-%m') AS month, from_ccy, count(*) AS rate_count
FROM staged_fx_rate GROUP BY 1, 2 ORDER BY from_ccy DESC, rate_count DESC"""

FX_MONTH_SUM_SQL = RATES_WITH + """
SELECT CAST(month(fx_date) AS INTEGER) AS month, CAST(sum(fx_rate) AS DECIMAL(20,3)) AS sum_rate
FROM staged_fx_rate GROUP BY 1"""

FX_MAX_RATE_SQL = RATES_WITH + """
SELECT from_ccy, max(fx_rate) AS max_rate FROM staged_fx_rate GROUP BY 1 ORDER BY max_rate DESC"""

FX_QUOTE_CONFLICTS_SQL = RATES_WITH + """
SELECT fx_date, from_ccy, count(*) AS quotes, count(DISTINCT fx_rate) AS distinct_rates,
       min(fx_rate) AS min_rate, max(fx_rate) AS max_rate
FROM staged_fx_rate GROUP BY 1, 2 HAVING count(*) >= 2"""

STAGED_CLOSING_PRICES_SQL = PRICES_WITH + """
SELECT fininstrmgnlattrbts_id, trd_dt, ccy, eod_price, day_high_price, day_low_price,
       eod_price_converted, day_high_price_converted, day_low_price_converted
FROM staged_closing_price"""

YEARLY_PRICE_STATS_SQL = PRICES_WITH + """,
grouped AS (
    SELECT CAST(year(trd_dt) AS INTEGER) AS year, fininstrmgnlattrbts_id,
           sum(CAST(eod_price * 10000 AS HUGEINT)) AS s, count(eod_price) AS n,
           CAST(sum(eod_price_converted) AS DECIMAL(20,4)) AS sum_eod_price_converted,
           min(eod_price) AS min_eod_price, max(eod_price) AS max_eod_price
    FROM staged_closing_price GROUP BY 1, 2
),
averaged AS (
    SELECT *, CASE WHEN n > 0 THEN CAST(CAST(sign(s) * ((2 * abs(s) * 10000 + n) // (2 * n)) AS DECIMAL(38,0))
                                        * 0.00000001 AS DECIMAL(14,8)) END AS avg_eod_price
    FROM grouped
)
SELECT year, fininstrmgnlattrbts_id, avg_eod_price, sum_eod_price_converted, min_eod_price, max_eod_price
FROM averaged WHERE avg_eod_price >= 10 ORDER BY year DESC"""

PRICE_COUNT_BY_CCY_SQL = PRICES_WITH + "SELECT ccy, count(*) AS price_count FROM staged_closing_price GROUP BY 1"

DROP_NULL_PRICES_SQL = STAGED_CLOSING_PRICES_SQL + """
WHERE fininstrmgnlattrbts_id IS NOT NULL AND trd_dt IS NOT NULL AND ccy IS NOT NULL AND eod_price IS NOT NULL
  AND day_high_price IS NOT NULL AND day_low_price IS NOT NULL AND eod_price_converted IS NOT NULL
  AND day_high_price_converted IS NOT NULL AND day_low_price_converted IS NOT NULL"""

FOREIGN_CCY_PRICES_SQL = PRICES_WITH + """
SELECT fininstrmgnlattrbts_id, trd_dt, ccy, eod_price, eod_price_converted
FROM staged_closing_price WHERE ccy IS NOT NULL AND ccy <> 'GBP'"""

MISSING_RATE_PRICES_SQL = PRICES_WITH + """
SELECT ccy, trd_dt, count(*) AS price_rows FROM staged_closing_price
WHERE ccy IS DISTINCT FROM 'GBP' AND NOT matched GROUP BY 1, 2"""

RATE_JOIN_FANOUT_SQL = PRICES_WITH + """
SELECT (SELECT count(*) FROM price_feed) AS rows_before, count(*) AS rows_after,
       count(*) - (SELECT count(*) FROM price_feed) AS extra_rows
FROM staged_closing_price"""

TOP_INSTRUMENTS_BY_PRICE_ROWS_SQL = PRICES_WITH + """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, fininstrmgnlattrbts_id) AS INTEGER) AS rank,
       fininstrmgnlattrbts_id, count(*) AS price_rows
FROM staged_closing_price WHERE fininstrmgnlattrbts_id IS NOT NULL
GROUP BY fininstrmgnlattrbts_id ORDER BY rank LIMIT 10"""

PRICE_CLEANING_AUDIT_SQL = f"""
WITH pairs AS (
    SELECT trd_dt AS raw_trd_dt,
           CASE WHEN regexp_full_match(trd_dt, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                THEN CAST(try_strptime(trd_dt, '%Y-%m-%d') AS DATE) END AS trd_dt,
           eod_price AS raw_eod, {_price("replace(eod_price, '£', '')")} AS eod_price,
           day_high_price AS raw_high, {_price("day_high_price")} AS day_high_price,
           day_low_price AS raw_low, {_price("day_low_price")} AS day_low_price
    FROM price_feed
)
SELECT 'trd_dt' AS column_name, count(*) FILTER (raw_trd_dt IS NULL) AS raw_null,
       count(*) FILTER (raw_trd_dt IS NOT NULL AND trd_dt IS NULL) AS lost,
       count(*) FILTER (contains(raw_trd_dt, '£')) AS stripped FROM pairs
UNION ALL
SELECT 'eod_price', count(*) FILTER (raw_eod IS NULL), count(*) FILTER (raw_eod IS NOT NULL AND eod_price IS NULL),
       count(*) FILTER (contains(raw_eod, '£')) FROM pairs
UNION ALL
SELECT 'day_high_price', count(*) FILTER (raw_high IS NULL), count(*) FILTER (raw_high IS NOT NULL AND day_high_price IS NULL),
       count(*) FILTER (contains(raw_high, '£')) FROM pairs
UNION ALL
SELECT 'day_low_price', count(*) FILTER (raw_low IS NULL), count(*) FILTER (raw_low IS NOT NULL AND day_low_price IS NULL),
       count(*) FILTER (contains(raw_low, '£')) FROM pairs"""

LATEST_CLOSE_PER_INSTRUMENT_SQL = f"WITH {CLEAN_PRICE_CTE.strip()}" + """
SELECT fininstrmgnlattrbts_id, trd_dt, ccy, eod_price FROM (
    SELECT *, row_number() OVER (PARTITION BY fininstrmgnlattrbts_id
                                 ORDER BY trd_dt DESC, received_at DESC, eod_price DESC, ccy DESC NULLS LAST) AS n
    FROM clean_price
    WHERE fininstrmgnlattrbts_id IS NOT NULL AND trd_dt IS NOT NULL AND eod_price IS NOT NULL
) WHERE n = 1"""

LATEST_PRICE_PER_KEY_SQL = f"WITH {CLEAN_PRICE_CTE.strip()}" + """
SELECT fininstrmgnlattrbts_id, trd_dt, ccy, eod_price, day_high_price, day_low_price, received_at FROM (
    SELECT *, row_number() OVER (PARTITION BY fininstrmgnlattrbts_id, trd_dt
                                 ORDER BY received_at DESC, eod_price DESC NULLS LAST, ccy DESC NULLS LAST,
                                          day_high_price DESC NULLS LAST, day_low_price DESC NULLS LAST) AS n
    FROM clean_price WHERE fininstrmgnlattrbts_id IS NOT NULL AND trd_dt IS NOT NULL
) WHERE n = 1"""

DIM_CLOSING_PRICE_SQL = f"""
SELECT row_number() OVER (ORDER BY fininstrmgnlattrbts_id, trd_dt) AS price_key, *
FROM ({LATEST_PRICE_PER_KEY_SQL})"""

MONTHLY_CLOSE_BY_INSTRUMENT_SQL = PRICES_WITH + """,
priced AS (
    SELECT CAST(year(trd_dt) AS INTEGER) AS year, CAST(month(trd_dt) AS INTEGER) AS month_number,
           fininstrmgnlattrbts_id, count(*) AS price_rows, count(eod_price_converted) AS priced_rows,
           sum(CAST(eod_price_converted * 10000 AS HUGEINT)) AS s
    FROM staged_closing_price
    WHERE trd_dt BETWEEN DATE '2016-01-01' AND DATE '2033-12-31'
    GROUP BY 1, 2, 3
)
SELECT year, month_number, fininstrmgnlattrbts_id, price_rows, priced_rows,
       CASE WHEN priced_rows > 0 THEN CAST(CAST(sign(s) * ((2 * abs(s) * 10000 + priced_rows) // (2 * priced_rows))
                                               AS DECIMAL(38,0)) * 0.00000001 AS DECIMAL(14,8)) END AS avg_close_gbp
FROM priced"""

FEED_ROW_COUNTS_SQL = """
SELECT 'fx_rate_feed' AS table_name, count(*) AS row_count FROM fx_rate_feed
UNION ALL SELECT 'price_feed', count(*) FROM price_feed
UNION ALL SELECT 'instrument_feed', count(*) FROM instrument_feed
UNION ALL SELECT 'instrument_dim', count(*) FROM instrument_dim
UNION ALL SELECT 'instrument_patch', count(*) FROM instrument_patch"""

UNDERLYING_BASKET_EXPOSURE_SQL = """
WITH members AS (
    SELECT instrm_id, trim(m) AS isin
    FROM instrument_dim, unnest(string_split(undlyng_isins, ',')) AS t(m)
    WHERE current_active = 1 AND undlyng_type = 'Bskt'
)
SELECT isin, count(DISTINCT instrm_id) AS baskets, count(*) AS occurrences
FROM members WHERE isin <> '' GROUP BY isin"""

PATCH_INSTRUMENTS_SQL = """
WITH full_nm AS (
    SELECT instrm_id, arg_max(instrm_fullnm, (applied_at, patch_id)) AS v
    FROM instrument_patch WHERE instrm_fullnm IS NOT NULL GROUP BY 1),
shrt_nm AS (
    SELECT instrm_id, arg_max(instrm_shrtnm, (applied_at, patch_id)) AS v
    FROM instrument_patch WHERE instrm_shrtnm IS NOT NULL GROUP BY 1),
active AS (
    SELECT instrm_id, arg_max_null(current_active, (applied_at, patch_id)) AS v
    FROM instrument_patch WHERE current_active_set = 1 GROUP BY 1)
SELECT d.instrm_key, d.instrm_id,
       CASE WHEN f.instrm_id IS NOT NULL THEN f.v ELSE d.instrm_fullnm END AS instrm_fullnm,
       CASE WHEN s.instrm_id IS NOT NULL THEN s.v ELSE d.instrm_shrtnm END AS instrm_shrtnm,
       CASE WHEN a.instrm_id IS NOT NULL THEN a.v ELSE d.current_active END AS current_active
FROM instrument_dim d
LEFT JOIN full_nm f ON f.instrm_id = d.instrm_id
LEFT JOIN shrt_nm s ON s.instrm_id = d.instrm_id
LEFT JOIN active a ON a.instrm_id = d.instrm_id"""

# ---- instruments ----------------------------------------------------------------------------------

_INSTRUMENT_KEYS = [
    ("fininstrmgnlattrbts_id", "instrm_id"),
    ("industry_nm", "industry_nm"),
    ("type", "type"),
    ("fininstrm_type", "instrm_type"),
    ("fininstrmgnlattrbts_fullnm", "instrm_fullnm"),
    ("fininstrmgnlattrbts_shrtnm", "instrm_shrtnm"),
    ("fininstrmgnlattrbts_clssfctntp", "instrm_clssfctntp"),
    ("fininstrmgnlattrbts_ntnlccy", "instrm_ntnlccy"),
    ("fininstrmgnlattrbts_cmmdtyderivind", "instrm_cmmdtyderivind"),
    ("issr", "issr"),
    ("tradgvnrltdattrbts_id", "trad_id"),
    ("tradgvnrltdattrbts_issrreq", "trad_issrreq"),
    ("tradgvnrltdattrbts_frsttraddt", "trad_frsttraddt"),
    ("tradgvnrltdattrbts_termntndt", "trad_termntndt"),
    ("techattrbts_rlvntcmptntauthrty", "tech_rlvntcmptntauthrty"),
    ("undlyng_type", "undlyng_type"),
    ("undlyng_subtype", "undlyng_subtype"),
    ("undlyng_isins", "undlyng_isins"),
]
_TS_KEYS = {"tradgvnrltdattrbts_frsttraddt", "tradgvnrltdattrbts_termntndt"}
_ISO = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]+(Z|[+-][0-9]{4})"


def _value(key: str) -> str:
    return f"json_extract_string(obj_line, '$.\"{key}\"')"


def _ts(key: str) -> str:
    v = _value(key)
    return f"CASE WHEN regexp_full_match({v}, '{_ISO}') THEN timezone('UTC', TRY_CAST({v} AS TIMESTAMPTZ)) END"


_REASONS = ",\n                ".join(
    [f"CASE WHEN NOT list_contains(json_keys(obj_line), '{k}') THEN 'missing_key:{k}' END" for k, _ in _INSTRUMENT_KEYS]
    + [
        f"CASE WHEN list_contains(json_keys(obj_line), '{k}') AND {_value(k)} IS NULL THEN 'null_value:{k}' END"
        for k, _ in _INSTRUMENT_KEYS
    ]
    + [f"CASE WHEN {_value(k)} IS NOT NULL AND ({_ts(k)}) IS NULL THEN 'bad_timestamp:{k}' END" for k in sorted(_TS_KEYS)]
)

_STAGED_COLUMNS = ",\n           ".join(
    (
        f"({_ts(k)}) AS {c}"
        if k in _TS_KEYS
        else f"array_to_string(list_sort(string_split({_value(k)}, ',')), ',') AS {c}"
        if c == "undlyng_isins"
        else f"{_value(k)} AS {c}"
    )
    for k, c in _INSTRUMENT_KEYS
)

INSTRUMENT_CHECKS_CTE = f"""
checked AS (
    SELECT line_id, feed_date, json_line,
           regexp_full_match(json_line, '\\s*') AS is_blank,
           coalesce(json_valid(json_line) AND json_type(CASE WHEN json_valid(json_line) THEN json_line END) = 'OBJECT',
                    false) AS is_object
    FROM instrument_feed
),
objects AS (
    SELECT *, CASE WHEN is_object THEN json_line END AS obj_line FROM checked
),
reasoned AS (
    SELECT *, CASE WHEN is_blank THEN [] WHEN NOT is_object THEN ['not_json']
                   ELSE list_sort(list_distinct(list_filter([
                {_REASONS}
                   ], lambda x: x IS NOT NULL))) END AS reasons
    FROM objects
),
staged_instrument AS (
    SELECT line_id,
           {_STAGED_COLUMNS}
    FROM reasoned WHERE NOT is_blank AND len(reasons) = 0
)"""

INSTRUMENTS_WITH = f"WITH {INSTRUMENT_CHECKS_CTE.strip()}\n"

STAGED_INSTRUMENTS_SQL = INSTRUMENTS_WITH + "SELECT * FROM staged_instrument"

INSTRUMENT_REJECTS_SQL = INSTRUMENTS_WITH + """
SELECT line_id, feed_date, reasons FROM reasoned WHERE NOT is_blank AND len(reasons) > 0"""

BASKET_INSTRUMENTS_SQL = INSTRUMENTS_WITH + """
SELECT line_id, instrm_id, instrm_type, undlyng_isins FROM staged_instrument WHERE undlyng_type = 'Bskt'"""

MULTI_ISIN_INSTRUMENTS_SQL = INSTRUMENTS_WITH + """
SELECT line_id, instrm_id, undlyng_type, undlyng_isins FROM staged_instrument WHERE length(undlyng_isins) > 12"""

INSTRUMENT_LOOKUP_SQL = INSTRUMENTS_WITH + """
SELECT line_id, type, instrm_fullnm, instrm_shrtnm, trad_termntndt, undlyng_isins
FROM staged_instrument WHERE instrm_id = 'GBP2LJJBIEN4'"""

UNEXPIRED_INSTRUMENTS_SQL = INSTRUMENTS_WITH + """
SELECT line_id, instrm_id, trad_termntndt FROM staged_instrument WHERE trad_termntndt > TIMESTAMP '2021-06-30 00:00:00'"""

DUPLICATE_INSTRUMENT_IDS_SQL = INSTRUMENTS_WITH + """
SELECT instrm_id, count(*) AS n FROM staged_instrument GROUP BY 1 HAVING count(*) >= 2"""

DUPLICATE_INSTRUMENT_ROWS_SQL = INSTRUMENTS_WITH + """
SELECT line_id, instrm_id, type, undlyng_isins, trad_termntndt FROM staged_instrument
WHERE instrm_id IN (SELECT instrm_id FROM staged_instrument GROUP BY 1 HAVING count(*) >= 2)
ORDER BY instrm_id, line_id"""

SURPLUS_DUPLICATES_SQL = INSTRUMENTS_WITH + """
SELECT line_id, undlyng_isins, instrm_id, undlyng_type, n FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY instrm_id ORDER BY undlyng_isins DESC, line_id) AS INTEGER) AS n
    FROM staged_instrument) WHERE n > 1"""

LATEST_INSTRUMENT_RECORD_SQL = INSTRUMENTS_WITH + """
SELECT instrm_id, line_id, type, instrm_fullnm, instrm_shrtnm, trad_termntndt, undlyng_isins FROM (
    SELECT *, row_number() OVER (PARTITION BY instrm_id ORDER BY line_id DESC) AS n FROM staged_instrument)
WHERE n = 1"""

UPPER_INSTRUMENT_IDS_SQL = INSTRUMENTS_WITH + """
SELECT upper(instrm_id) AS upper_id FROM (SELECT DISTINCT instrm_id FROM staged_instrument)"""

LIFESPAN_COUNTS_SQL = INSTRUMENTS_WITH + """
SELECT date_trunc('year', trad_frsttraddt) AS first_year, date_trunc('year', trad_termntndt) AS end_year,
       count(*) AS instruments
FROM staged_instrument GROUP BY 1, 2 ORDER BY end_year DESC, first_year"""

EXPIRY_COUNTS_SQL = INSTRUMENTS_WITH + """
SELECT date_trunc('year', trad_termntndt) AS end_year, count(*) AS instruments
FROM staged_instrument GROUP BY 1 ORDER BY end_year"""

CANONICAL_BASKETS_SQL = INSTRUMENTS_WITH + """
SELECT undlyng_isins, count(DISTINCT instrm_id) AS instruments,
       CAST(len(string_split(undlyng_isins, ',')) AS INTEGER) AS members
FROM staged_instrument WHERE undlyng_type = 'Bskt' AND undlyng_isins <> '' GROUP BY undlyng_isins"""

BASKET_EXPLODE_SQL = INSTRUMENTS_WITH + """
SELECT line_id, instrm_id, CAST(pos AS INTEGER) AS pos, isin FROM (
    SELECT line_id, instrm_id, unnest(string_split(undlyng_isins, ',')) AS isin,
           generate_subscripts(string_split(undlyng_isins, ','), 1) AS pos
    FROM staged_instrument WHERE undlyng_isins <> '')"""

BASKET_MEMBER_PREVIEW_SQL = INSTRUMENTS_WITH + """
SELECT line_id, instrm_id, undlyng_type, undlyng_isins, CAST(pos AS INTEGER) AS pos, basket FROM (
    SELECT line_id, instrm_id, undlyng_type, undlyng_isins, unnest(string_split(undlyng_isins, ',')) AS basket,
           generate_subscripts(string_split(undlyng_isins, ','), 1) AS pos
    FROM staged_instrument WHERE length(undlyng_isins) > 12)
ORDER BY instrm_id, line_id, pos
LIMIT 2000"""

JSON_KEY_PROFILE_SQL = INSTRUMENTS_WITH + """
SELECT key_name, count(*) AS lines FROM (
    SELECT DISTINCT line_id, unnest(json_keys(obj_line)) AS key_name FROM objects WHERE is_object)
GROUP BY 1"""

ORPHAN_PRICES_SQL = f"WITH {CLEAN_PRICE_CTE.strip()},\n{INSTRUMENT_CHECKS_CTE.strip()}" + """
SELECT fininstrmgnlattrbts_id, count(*) AS price_rows, min(trd_dt) AS first_trd_dt, max(trd_dt) AS last_trd_dt
FROM clean_price
WHERE fininstrmgnlattrbts_id IS NOT NULL
  AND fininstrmgnlattrbts_id NOT IN (SELECT instrm_id FROM staged_instrument WHERE instrm_id IS NOT NULL)
  AND fininstrmgnlattrbts_id NOT IN (SELECT instrm_id FROM instrument_dim WHERE instrm_id IS NOT NULL)
GROUP BY 1"""

NEW_INSTRUMENT_KEYS_SQL = INSTRUMENTS_WITH + """
SELECT instrm_id, (SELECT max(instrm_key) FROM instrument_dim) + row_number() OVER (ORDER BY instrm_id) AS instrm_key
FROM (SELECT DISTINCT instrm_id FROM staged_instrument
      WHERE instrm_id NOT IN (SELECT instrm_id FROM instrument_dim))"""

STAGED_PURGE_LITERAL_SQL = INSTRUMENTS_WITH + """
SELECT line_id, instrm_id, type FROM staged_instrument
WHERE NOT (instrm_id IN (SELECT instrm_id FROM instrument_dim) AND type = 'NewRcd')"""

CHANGED_INSTRUMENTS_SQL = INSTRUMENTS_WITH + """,
first_row AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY instrm_id ORDER BY undlyng_isins DESC, line_id) AS n
                   FROM staged_instrument) WHERE n = 1
)
SELECT d.instrm_key, d.instrm_id, d.instrm_fullnm AS old_fullnm, f.instrm_fullnm AS new_fullnm,
       d.instrm_shrtnm AS old_shrtnm, f.instrm_shrtnm AS new_shrtnm
FROM instrument_dim d JOIN first_row f ON d.instrm_id = f.instrm_id
WHERE f.trad_termntndt > TIMESTAMP '2021-06-30 00:00:00'
  AND (d.instrm_shrtnm IS DISTINCT FROM f.instrm_shrtnm OR d.instrm_fullnm IS DISTINCT FROM f.instrm_fullnm)"""

TYPED_STAGED_CLOSING_PRICES_SQL = PRICES_WITH + """
SELECT ccy, day_high_price, day_low_price, eod_price, day_high_price_converted, day_low_price_converted,
       eod_price_converted, fininstrmgnlattrbts_id, trd_dt
FROM staged_closing_price"""

PRICE_RANGE_ANOMALIES_SQL = f"WITH {CLEAN_PRICE_CTE.strip()}," + """
flagged AS (
    SELECT fininstrmgnlattrbts_id, CAST(year(trd_dt) AS INTEGER) AS year,
           coalesce(day_high_price < day_low_price, false) AS swapped,
           coalesce(day_high_price IS NOT NULL AND day_low_price IS NOT NULL AND eod_price IS NOT NULL
                    AND (eod_price < least(day_high_price, day_low_price)
                         OR eod_price > greatest(day_high_price, day_low_price)), false) AS outside
    FROM clean_price
)
SELECT fininstrmgnlattrbts_id, year, count(*) AS price_rows,
       count(*) FILTER (swapped) AS swapped_high_low, count(*) FILTER (outside) AS close_outside_range
FROM flagged GROUP BY 1, 2
HAVING count(*) FILTER (swapped) > 0 OR count(*) FILTER (outside) > 0"""

_DIM_COLUMNS = (
    "instrm_key, instrm_id, industry_nm, type, instrm_type, instrm_fullnm, instrm_shrtnm, instrm_clssfctntp, "
    "instrm_ntnlccy, instrm_cmmdtyderivind, issr, trad_id, trad_issrreq, trad_frsttraddt, trad_termntndt, "
    "tech_rlvntcmptntauthrty, undlyng_type, undlyng_subtype, undlyng_isins, basket_array, created_date, "
    "last_modified_date, current_active"
)
_STAGED_COLUMNS_LIST = (
    "instrm_id, industry_nm, type, instrm_type, instrm_fullnm, instrm_shrtnm, instrm_clssfctntp, instrm_ntnlccy, "
    "instrm_cmmdtyderivind, issr, trad_id, trad_issrreq, trad_frsttraddt, trad_termntndt, tech_rlvntcmptntauthrty, "
    "undlyng_type, undlyng_subtype, undlyng_isins"
)
_MERGE_NOW = "TIMESTAMP '2021-06-30 18:00:00'"
_FIRST_ROW_CTE = """
first_row AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY instrm_id ORDER BY undlyng_isins DESC, line_id) AS n
                   FROM staged_instrument) WHERE n = 1
)"""
_UPDATED_CTE = f"""
updated AS (
    SELECT d.* REPLACE (
               CASE WHEN ch THEN f_full ELSE d.instrm_fullnm END AS instrm_fullnm,
               CASE WHEN ch THEN f_shrt ELSE d.instrm_shrtnm END AS instrm_shrtnm,
               CASE WHEN ch THEN {_MERGE_NOW} ELSE d.last_modified_date END AS last_modified_date)
    FROM (
        SELECT d.*, f.instrm_fullnm AS f_full, f.instrm_shrtnm AS f_shrt,
               coalesce(f.instrm_id IS NOT NULL AND f.trad_termntndt > TIMESTAMP '2021-06-30 00:00:00'
                        AND (d.instrm_shrtnm IS DISTINCT FROM f.instrm_shrtnm
                             OR d.instrm_fullnm IS DISTINCT FROM f.instrm_fullnm), false) AS ch
        FROM instrument_dim d LEFT JOIN first_row f ON d.instrm_id = f.instrm_id
    ) d
)"""


def _inserted(source: str, order: str) -> str:
    return f"""
SELECT (SELECT max(instrm_key) FROM instrument_dim) + row_number() OVER (ORDER BY {order}) AS instrm_key,
       {_STAGED_COLUMNS_LIST},
       CASE WHEN undlyng_isins = '' THEN []::VARCHAR[] ELSE string_split(undlyng_isins, ',') END AS basket_array,
       {_MERGE_NOW} AS created_date, {_MERGE_NOW} AS last_modified_date, 1 AS current_active
FROM {source}"""


MERGE_DIM_INSTRUMENT_SQL = INSTRUMENTS_WITH + f""",{_FIRST_ROW_CTE.strip()},
{_UPDATED_CTE.strip()}
SELECT {_DIM_COLUMNS} FROM updated
UNION ALL
{_inserted("(SELECT * FROM first_row WHERE instrm_id NOT IN (SELECT instrm_id FROM instrument_dim))", "instrm_id")}"""

MERGE_DIM_INSTRUMENT_LITERAL_SQL = INSTRUMENTS_WITH + f""",{_FIRST_ROW_CTE.strip()},
{_UPDATED_CTE.strip()}
SELECT {_DIM_COLUMNS} FROM updated
UNION ALL
{_inserted("(SELECT * FROM staged_instrument WHERE NOT (instrm_id IN (SELECT instrm_id FROM instrument_dim) AND type = 'NewRcd'))", "instrm_id, line_id")}"""

_HISTORY_COMPARED = [
    "industry_nm", "instrm_type", "instrm_fullnm", "instrm_shrtnm", "instrm_clssfctntp", "instrm_ntnlccy",
    "instrm_cmmdtyderivind", "issr", "trad_id", "trad_issrreq", "trad_frsttraddt", "trad_termntndt",
    "tech_rlvntcmptntauthrty", "undlyng_type", "undlyng_subtype", "undlyng_isins",
]

MERGE_DIM_INSTRUMENT_HISTORY_SQL = INSTRUMENTS_WITH + f""",{_FIRST_ROW_CTE.strip()},
current_row AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY instrm_id ORDER BY instrm_key DESC) AS k
                   FROM instrument_dim WHERE current_active = 1) WHERE k = 1
),
versions AS (
    SELECT f.* FROM first_row f LEFT JOIN current_row c ON f.instrm_id = c.instrm_id
    WHERE c.instrm_id IS NULL OR {" OR ".join(f"f.{c} IS DISTINCT FROM c.{c}" for c in _HISTORY_COMPARED)}
)
SELECT d.* REPLACE (
           CASE WHEN d.current_active = 1 AND d.instrm_id IN (SELECT instrm_id FROM versions) THEN 0
                ELSE d.current_active END AS current_active,
           CASE WHEN d.current_active = 1 AND d.instrm_id IN (SELECT instrm_id FROM versions) THEN {_MERGE_NOW}
                ELSE d.last_modified_date END AS last_modified_date)
FROM instrument_dim d
UNION ALL
{_inserted("versions", "instrm_id")}"""

DISTINCT_ROW_COUNTS_SQL = f"WITH {STAGED_FX_RATE_CTE.strip()},\n{CLEAN_PRICE_CTE.strip()},\n{STAGED_CLOSING_PRICE_CTE.strip()},\n{INSTRUMENT_CHECKS_CTE.strip()}" + """
SELECT 'fx_rate_feed' AS table_name, (SELECT count(*) FROM fx_rate_feed) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM fx_rate_feed)) AS distinct_rows
UNION ALL SELECT 'price_feed', (SELECT count(*) FROM price_feed), (SELECT count(*) FROM (SELECT DISTINCT * FROM price_feed))
UNION ALL SELECT 'instrument_feed', (SELECT count(*) FROM instrument_feed),
                 (SELECT count(*) FROM (SELECT DISTINCT * FROM instrument_feed))
UNION ALL SELECT 'staged_fx_rate', (SELECT count(*) FROM staged_fx_rate),
                 (SELECT count(*) FROM (SELECT DISTINCT * FROM staged_fx_rate))
UNION ALL SELECT 'staged_instrument', (SELECT count(*) FROM staged_instrument),
                 (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (line_id) FROM staged_instrument))
UNION ALL SELECT 'staged_closing_price', (SELECT count(*) FROM staged_closing_price),
                 (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (matched) FROM staged_closing_price))"""

DAILY_ARRIVALS_SQL = f"WITH {CLEAN_PRICE_CTE.strip()}" + """
SELECT CAST(received_at AS DATE) AS arrival_date, count(*) AS rows,
       count(*) FILTER (trd_dt < CAST(received_at AS DATE) - INTERVAL 1 DAY) AS late,
       count(*) FILTER (trd_dt IS NULL) AS undated
FROM clean_price GROUP BY 1"""

_BASKET_KEYS_CTE = """
basket_keys AS (
    SELECT undlyng_isins, row_number() OVER (ORDER BY undlyng_isins) AS basket_key
    FROM (SELECT DISTINCT undlyng_isins FROM {dim}
          WHERE current_active = 1 AND undlyng_type = 'Bskt' AND undlyng_isins <> '')
)"""


def _bridge_select(dim: str) -> str:
    return f"""
SELECT DISTINCT k.basket_key, d.instrm_key, m.isin
FROM {dim} d JOIN basket_keys k ON d.undlyng_isins = k.undlyng_isins,
     unnest(string_split(d.undlyng_isins, ',')) AS m(isin)
WHERE d.current_active = 1 AND d.undlyng_type = 'Bskt'"""


BASKET_BRIDGE_SQL = "WITH " + _BASKET_KEYS_CTE.format(dim="instrument_dim").strip() + _bridge_select("instrument_dim")

FACT_SECURITY_SQL = PRICES_WITH + "," + _BASKET_KEYS_CTE.format(dim="instrument_dim").strip() + """,
current_row AS (
    SELECT instrm_id, instrm_key,
           CASE WHEN undlyng_type = 'Bskt' AND undlyng_isins <> '' THEN undlyng_isins END AS basket
    FROM (SELECT *, row_number() OVER (PARTITION BY instrm_id ORDER BY instrm_key DESC) AS k
          FROM instrument_dim WHERE current_active = 1) WHERE k = 1
)
SELECT p.fininstrmgnlattrbts_id AS instrm_id, p.trd_dt, p.eod_price, p.day_high_price, p.day_low_price,
       p.eod_price_converted, p.day_high_price_converted, p.day_low_price_converted,
       CASE WHEN p.trd_dt BETWEEN DATE '2016-01-01' AND DATE '2033-12-31'
            THEN CAST(date_diff('day', DATE '2016-01-01', p.trd_dt) + 1 AS BIGINT) END AS trd_date_key,
       c.instrm_key, k.basket_key, CAST(year(p.trd_dt) AS INTEGER) AS year
FROM staged_closing_price p
LEFT JOIN current_row c ON p.fininstrmgnlattrbts_id = c.instrm_id
LEFT JOIN basket_keys k ON c.basket = k.undlyng_isins"""

_FEED_FIGURES = f"WITH {STAGED_FX_RATE_CTE.strip()},\n{CLEAN_PRICE_CTE.strip()},\n{STAGED_CLOSING_PRICE_CTE.strip()},\n{INSTRUMENT_CHECKS_CTE.strip()},\n" + """
figures AS (
    SELECT (SELECT count(*) FROM fx_rate_feed) AS fx_read,
           (SELECT count(*) FROM staged_fx_rate) AS fx_staged,
           (SELECT count(*) FROM (SELECT DISTINCT * FROM staged_fx_rate)) AS fx_distinct,
           (SELECT count(*) FROM instrument_feed) AS instr_read,
           (SELECT count(*) FROM staged_instrument) AS instr_staged,
           (SELECT count(*) FROM reasoned WHERE NOT is_blank AND len(reasons) > 0) AS instr_rejected,
           (SELECT count(*) FROM price_feed) AS price_read,
           (SELECT count(*) FROM staged_closing_price) AS price_staged
)"""

STAGE_ALL_FEEDS_SQL = _FEED_FIGURES + """
SELECT 'fx_rate' AS feed, fx_read AS rows_read, fx_staged AS rows_staged, fx_read - fx_staged AS rows_rejected FROM figures
UNION ALL SELECT 'instrument', instr_read, instr_staged, instr_rejected FROM figures
UNION ALL SELECT 'closing_price', price_read, price_staged, 0 FROM figures"""

LOAD_AUDIT_SQL = _FEED_FIGURES + """
SELECT 'run-0001' AS run_id, check_name, expected, actual, expected = actual AS passed FROM (
    SELECT 'fx_distinct_read_back' AS check_name, fx_staged AS expected, fx_distinct AS actual FROM figures
    UNION ALL SELECT 'price_join_fanout', price_read, price_staged FROM figures
    UNION ALL SELECT 'price_read_back', price_staged, price_staged FROM figures
    UNION ALL SELECT 'fx_rejects', 0, fx_read - fx_staged FROM figures
    UNION ALL SELECT 'instrument_rejects', 0, instr_rejected FROM figures)"""

WAREHOUSE_REFRESH_SQL = (
    _FEED_FIGURES
    + ","
    + _FIRST_ROW_CTE.strip()
    + ",\n"
    + _UPDATED_CTE.strip()
    + ",\nmerged AS (\n    SELECT "
    + _DIM_COLUMNS
    + " FROM updated\n    UNION ALL"
    + _inserted("(SELECT * FROM first_row WHERE instrm_id NOT IN (SELECT instrm_id FROM instrument_dim))", "instrm_id")
    + "\n),\n"
    + _BASKET_KEYS_CTE.format(dim="merged").strip()
    + ",\nbridge AS ("
    + _bridge_select("merged")
    + "\n)\n"
    + """SELECT 'staged_fx_rate' AS table_name, fx_staged AS row_count FROM figures
UNION ALL SELECT 'staged_instrument', instr_staged FROM figures
UNION ALL SELECT 'staged_closing_price', price_staged FROM figures
UNION ALL SELECT 'dim_date', 6575
UNION ALL SELECT 'dim_instrument', (SELECT count(*) FROM merged)
UNION ALL SELECT 'dim_instrument_attr', (SELECT count(*) FROM bridge)
UNION ALL SELECT 'fact_security', price_staged FROM figures"""
)

# DuckDB's JSON parser also accepts NaN and Infinity literals, which RFC 8259 (and the job) reject; the
# statement is exact on feeds without such literals.
JSON_VALIDITY_SQL = """
SELECT line_id, coalesce(json_valid(json_line), false) AS is_json,
       coalesce(json_valid(json_line) AND json_type(CASE WHEN json_valid(json_line) THEN json_line END) = 'OBJECT',
                false) AS is_object
FROM instrument_feed"""

# The job keeps the highest of conflicting quotes for a (date, pair).
DIM_RATE_SQL = RATES_WITH + """
SELECT row_number() OVER (ORDER BY fx_date, from_ccy, to_ccy) AS rate_key, fx_date, from_ccy, to_ccy,
       max(fx_rate) AS fx_rate, count(*) AS quotes
FROM staged_fx_rate GROUP BY fx_date, from_ccy, to_ccy"""


def _replayed_columns() -> str:
    cols = []
    for c in _DIM_COLUMNS.split(", "):
        if c == "instrm_fullnm":
            cols.append("CASE WHEN p.instrm_id IS NOT NULL THEN p.last_full ELSE b.instrm_fullnm END AS instrm_fullnm")
        elif c == "instrm_shrtnm":
            cols.append("CASE WHEN p.instrm_id IS NOT NULL THEN p.last_shrt ELSE b.instrm_shrtnm END AS instrm_shrtnm")
        elif c == "last_modified_date":
            cols.append(
                "CASE WHEN p.changed IS NOT NULL THEN CAST(p.changed AS TIMESTAMP) + INTERVAL 18 HOUR "
                "WHEN p.instrm_id IS NOT NULL AND (p.first_full IS DISTINCT FROM b.instrm_fullnm "
                "OR p.first_shrt IS DISTINCT FROM b.instrm_shrtnm) "
                "THEN CAST(p.first_day AS TIMESTAMP) + INTERVAL 18 HOUR ELSE b.last_modified_date END AS last_modified_date"
            )
        else:
            cols.append(f"b.{c}")
    return ",\n       ".join(cols)


# Each delivery day's batch through the default merge, in date order (as_of = the day, now = the day
# at 18:00): new ids enter from their first day; names follow the last qualifying day, and the stamp the
# last day whose names differed from those before it.
REPLAY_INSTRUMENT_BATCHES_SQL = INSTRUMENTS_WITH + f""",
first_by_day AS (
    SELECT * FROM (
        SELECT s.*, f.feed_date,
               row_number() OVER (PARTITION BY s.instrm_id, f.feed_date ORDER BY s.undlyng_isins DESC, s.line_id) AS n
        FROM staged_instrument s JOIN instrument_feed f USING (line_id)) WHERE n = 1
),
inserted AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY instrm_id ORDER BY feed_date) AS k
        FROM first_by_day WHERE instrm_id NOT IN (SELECT instrm_id FROM instrument_dim)) WHERE k = 1
),
keyed AS (
    SELECT *, (SELECT max(instrm_key) FROM instrument_dim)
              + row_number() OVER (ORDER BY feed_date, instrm_id) AS new_key
    FROM inserted
),
base AS (
    SELECT {_DIM_COLUMNS} FROM instrument_dim
    UNION ALL
    SELECT new_key AS instrm_key, {_STAGED_COLUMNS_LIST},
           CASE WHEN undlyng_isins = '' THEN []::VARCHAR[] ELSE string_split(undlyng_isins, ',') END AS basket_array,
           CAST(feed_date AS TIMESTAMP) + INTERVAL 18 HOUR AS created_date,
           CAST(feed_date AS TIMESTAMP) + INTERVAL 18 HOUR AS last_modified_date, 1 AS current_active
    FROM keyed
),
relevant AS (
    SELECT q.instrm_id, q.feed_date, q.instrm_fullnm, q.instrm_shrtnm
    FROM first_by_day q LEFT JOIN keyed k ON q.instrm_id = k.instrm_id
    WHERE q.trad_termntndt > CAST(q.feed_date AS TIMESTAMP) AND (k.instrm_id IS NULL OR q.feed_date > k.feed_date)
),
sequenced AS (
    SELECT *, lag(instrm_fullnm) OVER w AS prev_full, lag(instrm_shrtnm) OVER w AS prev_shrt,
           row_number() OVER w AS r
    FROM relevant WINDOW w AS (PARTITION BY instrm_id ORDER BY feed_date)
),
per_id AS (
    SELECT instrm_id, min(feed_date) AS first_day,
           arg_min(instrm_fullnm, feed_date) AS first_full, arg_min(instrm_shrtnm, feed_date) AS first_shrt,
           arg_max(instrm_fullnm, feed_date) AS last_full, arg_max(instrm_shrtnm, feed_date) AS last_shrt,
           max(CASE WHEN r > 1 AND (instrm_fullnm IS DISTINCT FROM prev_full OR instrm_shrtnm IS DISTINCT FROM prev_shrt)
                    THEN feed_date END) AS changed
    FROM sequenced GROUP BY instrm_id
)
SELECT {_replayed_columns()}
FROM base b LEFT JOIN per_id p ON b.instrm_id = p.instrm_id"""

# ---- prices and instruments over time -------------------------------------------------------------

_FILLED = _converted("eod_price").replace("p.ccy = 'GBP'", "false")

FILL_MISSING_RATES_SQL = f"WITH {STAGED_FX_RATE_CTE.strip()},\n{CLEAN_PRICE_CTE.strip()}," + f"""
unmatched AS (
    SELECT *, (SELECT max(fx_date) FROM staged_fx_rate e WHERE e.from_ccy = c.ccy AND e.fx_date < c.trd_dt) AS rate_date
    FROM clean_price c
    WHERE ccy <> 'GBP' AND trd_dt IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM staged_fx_rate s WHERE s.from_ccy = c.ccy AND s.fx_date = c.trd_dt)
)
SELECT p.fininstrmgnlattrbts_id, p.trd_dt, p.ccy, p.eod_price, p.rate_date, r.fx_rate, {_FILLED}
FROM unmatched p LEFT JOIN staged_fx_rate r ON p.ccy = r.from_ccy AND p.rate_date = r.fx_date"""

DAILY_CLOSE_RETURNS_SQL = f"""
SELECT *, CAST(eod_price - prev_close AS DOUBLE) / nullif(CAST(prev_close AS DOUBLE), 0) AS close_return FROM (
    SELECT fininstrmgnlattrbts_id, trd_dt, eod_price, lag(trd_dt) OVER w AS prev_trd_dt, lag(eod_price) OVER w AS prev_close
    FROM ({LATEST_PRICE_PER_KEY_SQL}) WHERE eod_price IS NOT NULL
    WINDOW w AS (PARTITION BY fininstrmgnlattrbts_id ORDER BY trd_dt))"""

PRICE_COVERAGE_BY_DAY_SQL = f"WITH {CLEAN_PRICE_CTE.strip()}" + """
SELECT CAST(d AS DATE) AS full_date, date_diff('day', DATE '2016-01-01', CAST(d AS DATE)) + 1 AS date_key,
       strftime(d, '%B %d, %Y') AS date_desc, count(p.received_at) AS price_rows,
       count(DISTINCT p.fininstrmgnlattrbts_id) AS instruments
FROM generate_series(DATE '2021-01-01', DATE '2021-01-13', INTERVAL 1 DAY) AS t(d)
LEFT JOIN clean_price p ON p.trd_dt = CAST(d AS DATE)
GROUP BY d"""

UNDERLYING_CHANGES_SQL = INSTRUMENTS_WITH + """,
old_list AS (
    SELECT instrm_id, arg_max(undlyng_isins, instrm_key) AS isins FROM instrument_dim WHERE current_active = 1 GROUP BY 1),
new_list AS (SELECT instrm_id, arg_max(undlyng_isins, line_id) AS isins FROM staged_instrument GROUP BY 1),
old_member AS (
    SELECT DISTINCT instrm_id, trim(m) AS isin FROM old_list, unnest(string_split(isins, ',')) AS t(m)
    WHERE trim(m) <> '' AND instrm_id IN (SELECT instrm_id FROM new_list)),
new_member AS (
    SELECT DISTINCT instrm_id, trim(m) AS isin FROM new_list, unnest(string_split(isins, ',')) AS t(m)
    WHERE trim(m) <> '' AND instrm_id IN (SELECT instrm_id FROM old_list))
SELECT *, 'added' AS change FROM (SELECT * FROM new_member EXCEPT SELECT * FROM old_member)
UNION ALL
SELECT *, 'removed' FROM (SELECT * FROM old_member EXCEPT SELECT * FROM new_member)"""

UNDERLYING_YEARLY_PRICES_SQL = f"""
WITH fact AS ({FACT_SECURITY_SQL}),
bridge AS ({BASKET_BRIDGE_SQL}),
member AS (SELECT DISTINCT basket_key, instrm_key, trim(isin) AS isin FROM bridge WHERE trim(isin) <> ''),
grouped AS (
    SELECT isin, year, count(DISTINCT instrm_id) AS instruments, count(*) AS price_rows,
           sum(CAST(eod_price_converted * 10000 AS HUGEINT)) AS s, count(eod_price_converted) AS n
    FROM fact JOIN member USING (basket_key, instrm_key) WHERE year IS NOT NULL GROUP BY 1, 2
)
SELECT isin, year, instruments, price_rows,
       CASE WHEN n > 0 THEN CAST(CAST(sign(s) * ((2 * abs(s) * 10000 + n) // (2 * n)) AS DECIMAL(38,0))
                                 * 0.00000001 AS DECIMAL(14,8)) END AS avg_close_gbp
FROM grouped"""
