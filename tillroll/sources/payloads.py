"""Visit payloads: JSON arrays of flat visit records inside a text column.

A payload is accepted when its trimmed text is a JSON array of objects
(single quotes may stand in for double quotes) and every value converts:
ids to 64-bit integers, ``visit_date`` from 'YYYY-MM-DD' to a real date and
``line_size`` to a double; numbers may be quoted.  Missing keys and JSON
``null`` give NULL, other keys are ignored, and one bad value rejects the
whole payload.  Parsing is done per row with Spark's JSON reader: fields are
first read as text, then converted, so a quoted number is accepted and a
boolean or a fraction where an id belongs is caught rather than nulled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.scalars import integer_text, number_text, strict_iso_date, trim_blank
from tillroll.schemas import VISIT_FIELDS

STATUS_OK = "ok"
STATUS_NOT_JSON = "not_json"
STATUS_NOT_ARRAY = "not_array"
STATUS_BAD_VALUE = "bad_value"

_TEXT_RECORDS = "array<struct<product_id:string,visit_date:string,line_size:string," \
                "employer_id:string,shop_id:string>>"
_JSON_OPTS = {"allowSingleQuotes": "true", "allowNonNumericNumbers": "false", "mode": "PERMISSIVE"}

_CONVERT = {
    "product_id": integer_text, "visit_date": strict_iso_date, "line_size": number_text,
    "employer_id": integer_text, "shop_id": integer_text,
}


def _typed(rec: Column) -> Column:
    return F.struct(*[_CONVERT[f](rec[f]).alias(f) for f in VISIT_FIELDS])


def _bad(rec: Column) -> Column:
    bad = None
    for f in VISIT_FIELDS:
        b = rec[f].isNotNull() & _CONVERT[f](rec[f]).isNull()
        bad = b if bad is None else bad | b
    return bad


def classify_payloads(payloads: DataFrame, text_col: str = "visits_data") -> DataFrame:
    """Add ``status``, ``rows_in`` and typed ``records`` to each payload row.

    ``records`` is an array of (product_id, visit_date, line_size,
    employer_id, shop_id) structs, set only for accepted payloads.
    """
    out = payloads.withColumn("_t", trim_blank(text_col))
    t = F.col("_t")
    out = out.withColumn("_parsed", F.when(t.startswith("["), F.from_json(t, _TEXT_RECORDS, _JSON_OPTS)))
    p = F.col("_parsed")
    # the reader stops after the first complete value; text with anything behind it fails in one
    # of two wrappings: a stray bracket closes the first, a comma or brace breaks the second
    is_json = t.isNotNull() & (t != "") & \
        F.from_json(F.concat(F.lit("["), t, F.lit("]")), "array<string>", _JSON_OPTS).isNotNull() & \
        F.from_json(F.concat(F.lit('{"v":'), t, F.lit("}")), "map<string,string>", _JSON_OPTS).isNotNull()
    objects = p.isNotNull() & ~F.exists(p, lambda r: r.isNull())
    status = (F.when(~is_json, STATUS_NOT_JSON)
              .when(~objects, STATUS_NOT_ARRAY)
              .when(F.exists(p, _bad), STATUS_BAD_VALUE)
              .otherwise(STATUS_OK))
    out = out.withColumn("status", status)
    return out.withColumn(
        "rows_in", F.when(F.col("status").isin(STATUS_OK, STATUS_BAD_VALUE), F.size(p)).cast("long")
    ).withColumn(
        "records", F.when(F.col("status") == STATUS_OK, F.transform(p, _typed))
    ).drop("_parsed", "_t")


def payload_records(classified: DataFrame) -> DataFrame:
    """One row per record of each accepted payload, with its 1-based position."""
    ok = classified.filter(F.col("status") == STATUS_OK)
    exploded = ok.select("payload_id", "action", F.posexplode("records").alias("pos", "rec"))
    return exploded.select("payload_id", "action", (F.col("pos") + 1).cast("int").alias("record_no"),
                           *[F.col("rec")[f].alias(f) for f in VISIT_FIELDS])
