"""Validation of exchange-rate answers, as Spark column expressions.

A good answer body is a JSON object such as
``{"amount": 1.0, "base": "USD", "date": "2025-07-01", "rates": {"AUD": 1.5186, ...}}``.
Only ``rates`` and ``date`` are read.  A body is accepted when ``rates`` is a
non-empty object of distinct codes whose values are all JSON numbers, and
``date``, when present and not null, is a real ``YYYY-MM-DD`` date.

Everything here is built from Spark's JSON functions, so validation runs in
the JVM inside whole-stage code generation; no Python touches the bodies.
``get_json_object`` returns an object value re-serialized in compact form
(strings quoted, numbers bare, no blanks), so a value that is not a number is
a ``":`` followed by anything but a digit or a minus sign; that test is a
linear scan, whatever the number of codes.  A number beyond the range of a
double is accepted as the infinity it becomes.  ``json_object_keys`` lists keys
with repeats, which finds a code given twice.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reasons a run yields no rates, in the order they are tested.
FETCH_FAILED = "fetch_failed"
BAD_JSON = "bad_json"
NO_RATES = "no_rates"
BAD_RATE = "bad_rate"
REPEATED_CODE = "repeated_code"
BAD_DATE = "bad_date"
REASONS = (FETCH_FAILED, BAD_JSON, NO_RATES, BAD_RATE, REPEATED_CODE, BAD_DATE)

# In a compact JSON object: a key's closing quote (after an even number of
# backslashes, so not an escaped one) and a colon, then a value that does not
# start like a number. Numbers beyond a double's range are written as the text
# "Infinity" there.
NON_NUMBER_VALUE = r'(^|[^\\])(\\\\)*":(?!"-?Infinity"[,}])[^-0-9]'
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

RATES_MAP = "map<string,double>"
TEXT_MAP = "map<string,string>"


def succeeded(status: Column) -> Column:
    """HTTP status 200-299; NULL (network error, timeout) is a failure."""
    return F.coalesce((status >= 200) & (status <= 299), F.lit(False))


def parts(body: Column) -> dict[str, Column]:
    """The pieces of a body that validation and flattening use."""
    doc = F.try_parse_json(body)
    rates_raw = F.get_json_object(body, "$.rates")
    rates_kind = F.schema_of_variant(F.variant_get(doc, "$.rates", "variant"))
    codes = F.json_object_keys(rates_raw)
    return {
        "doc": doc,
        "rates_raw": rates_raw,
        "rates_kind": rates_kind,
        "codes": codes,
        "date_raw": F.get_json_object(body, "$.date"),
    }


def is_json(body: Column) -> Column:
    """Whether the whole body is one JSON value. It is read as the only element of
    an array, so that text after the value is an error too."""
    only = F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<string>", {"allowSingleQuotes": "false"})
    return F.coalesce((F.size(only) == 1) & only[0].isNotNull(), F.lit(False))


def is_object(body: Column) -> Column:
    """Whether the whole body is one JSON object; NULL is none."""
    return body.isNotNull() & F.json_object_keys(body).isNotNull() & is_json(body)


def has_infinity_text(body: Column) -> Column:
    """Whether a rate is the text ``Infinity`` itself, in quotes, and not such a number:
    read as text, the number keeps quotes."""
    values = F.map_values(F.from_json(body, f"rates {TEXT_MAP}")["rates"])
    return F.coalesce(F.exists(values, lambda v: v.isin("Infinity", "-Infinity")), F.lit(False))


def rejection(status: Column, body: Column) -> Column:
    """The first reason the answer yields no rates, or NULL when it is accepted."""
    p = parts(body)
    quoted = F.when(p["doc"].isNotNull(), p["rates_kind"].startswith("OBJECT<")).otherwise(
        p["codes"].isNotNull() & p["rates_raw"].startswith("{")
    )
    no_rates = p["rates_raw"].isNull() | ~F.coalesce(quoted, F.lit(False)) | (F.size(p["codes"]) == 0)
    bad_rate = p["rates_raw"].rlike(NON_NUMBER_VALUE) | (p["rates_raw"].contains('Infinity"') & has_infinity_text(body))
    repeated = F.size(p["codes"]) != F.size(F.array_distinct(p["codes"]))
    bad_date = p["date_raw"].isNotNull() & (
        ~p["date_raw"].rlike(ISO_DATE) | F.try_to_date(p["date_raw"], "yyyy-MM-dd").isNull()
    )
    return (
        F.when(~succeeded(status), F.lit(FETCH_FAILED))
        .when(~is_object(body), F.lit(BAD_JSON))
        .when(no_rates, F.lit(NO_RATES))
        .when(bad_rate, F.lit(BAD_RATE))
        .when(repeated, F.lit(REPEATED_CODE))
        .when(bad_date, F.lit(BAD_DATE))
    )


def rate_date(body: Column, logical_date: Column) -> Column:
    """The payload's date, or the logical date when the payload has none."""
    d = F.get_json_object(body, "$.date")
    return F.when(d.isNull(), logical_date).otherwise(F.try_to_date(d, "yyyy-MM-dd"))


def rates(body: Column) -> Column:
    """``map<code, rate>`` of an accepted body."""
    return F.from_json(F.get_json_object(body, "$.rates"), RATES_MAP)
