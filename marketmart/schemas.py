"""Column names, staged types and the instrument key mapping shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

BASE_CCY = "GBP"

RATE_DECIMAL = T.DecimalType(10, 3)
PRICE_DECIMAL = T.DecimalType(10, 4)

# Source key of each instrument JSON record, paired with its staged column name, in staged column order.
INSTRUMENT_KEY_MAP = [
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

INSTRUMENT_SOURCE_KEYS = [src for src, _ in INSTRUMENT_KEY_MAP]
INSTRUMENT_STAGED_COLUMNS = [dst for _, dst in INSTRUMENT_KEY_MAP]

# Source keys that carry ISO-8601 timestamps.
INSTRUMENT_TIMESTAMP_KEYS = ["tradgvnrltdattrbts_frsttraddt", "tradgvnrltdattrbts_termntndt"]

# Every source key is read as text: booleans become 'true'/'false', strings keep their value.
INSTRUMENT_RAW_SCHEMA = T.StructType([T.StructField(k, T.StringType()) for k in INSTRUMENT_SOURCE_KEYS])

DIM_INSTRUMENT_COLUMNS = (
    ["instrm_key"]
    + INSTRUMENT_STAGED_COLUMNS
    + ["basket_array", "created_date", "last_modified_date", "current_active"]
)

DIM_TIMESTAMP_COLUMNS = ["trad_frsttraddt", "trad_termntndt", "created_date", "last_modified_date"]

PRICE_MEASURES = ["eod_price", "day_high_price", "day_low_price"]
PRICE_RAW_COLUMNS = ["fininstrmgnlattrbts_id", "trd_dt", "ccy"] + PRICE_MEASURES

STAGED_PRICE_COLUMNS = [
    "fininstrmgnlattrbts_id",
    "trd_dt",
    "ccy",
    "eod_price",
    "day_high_price",
    "day_low_price",
    "eod_price_converted",
    "day_high_price_converted",
    "day_low_price_converted",
]

STAGED_RATE_COLUMNS = ["fx_date", "from_ccy", "to_ccy", "fx_rate"]

FX_FEED_SCHEMA = T.StructType(
    [
        T.StructField("fx_date", T.StringType()),
        T.StructField("ccy_pair", T.StringType()),
        T.StructField("fx_rate", T.StringType()),
    ]
)

PRICE_FEED_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in PRICE_RAW_COLUMNS]
    + [T.StructField("received_at", T.TimestampNTZType())]
)
