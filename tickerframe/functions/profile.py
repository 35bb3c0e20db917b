"""Flattening of vendor company-profile payloads (JSON objects)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerframe.functions.columns import whole_number

# Vendor keys of a company profile and the column each one fills.
PROFILE_KEYS = {
    "longName": "company_name",
    "sector": "sector",
    "industry": "industry",
    "marketCap": "market_cap",
    "country": "country",
    "exchange": "exchange",
}

_PAYLOADS = T.ArrayType(T.MapType(T.StringType(), T.StringType()))


def payload_map(payload: str | Column) -> Column:
    """Parse a payload into a string map; NULL unless it is a JSON object.

    Numbers keep their JSON text, JSON ``null`` becomes a NULL value, and
    escaped Unicode decodes to the same string as raw Unicode. The payload is
    read as the only element of a list, which refuses text after the object.
    """
    p = F.col(payload) if isinstance(payload, str) else payload
    strict = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    objects = F.from_json(F.concat(F.lit("["), p, F.lit("]")), _PAYLOADS, strict)
    return F.when(F.size(objects) == 1, F.get(objects, F.lit(0)))


def is_json_number(payload: str | Column, key: str) -> Column:
    """True when the payload's top-level ``key`` holds a JSON number, false for any other value.

    The string map of :func:`payload_map` keeps a number and a string with the
    same digits alike, so the value's JSON type is read from the payload's
    variant form. Payloads the variant parser refuses (repeated keys) give
    NULL, and the caller falls back to the text.
    """
    p = F.col(payload) if isinstance(payload, str) else payload
    kind = F.schema_of_variant(F.variant_get(F.try_parse_json(p), f"$.{key}", "variant"))
    return kind.isin("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE") | kind.startswith("DECIMAL")


def profile_fields(
    parsed: str | Column, fallback_name: str | Column, payload: str | Column = "payload"
) -> list[Column]:
    """Profile columns of a parsed payload map, in company_metadata order (no ticker).

    ``parsed`` is the output of :func:`payload_map`, computed once per row.

    ``company_name`` is the ``longName`` value when the key is present, even when
    it is null; only an absent key falls back to ``fallback_name``. ``market_cap``
    is the numeric ``marketCap`` as BIGINT (``1.2E9`` gives 1200000000); a
    string, boolean or other non-numeric value gives NULL. Invalid payloads
    give NULL everywhere.
    """
    m = F.col(parsed) if isinstance(parsed, str) else parsed
    fb = F.col(fallback_name) if isinstance(fallback_name, str) else fallback_name
    name = F.when(
        m.isNotNull(),
        F.when(F.map_contains_key(m, F.lit("longName")), F.try_element_at(m, F.lit("longName"))).otherwise(fb),
    )
    cols = [name.alias("company_name")]
    for key in ("sector", "industry"):
        cols.append(F.try_element_at(m, F.lit(key)).alias(PROFILE_KEYS[key]))
    cap = F.try_element_at(m, F.lit("marketCap"))
    numeric = F.coalesce(is_json_number(payload, "marketCap"), F.lit(True))
    cols.append(F.when(numeric, whole_number(cap)).alias("market_cap"))
    for key in ("country", "exchange"):
        cols.append(F.try_element_at(m, F.lit(key)).alias(PROFILE_KEYS[key]))
    return cols
