"""Webhook payload decoding: three JSON shapes into typed application rows.

Bodies are parsed once into a VARIANT (``try_parse_json``); each field is
then read by path, first non-NULL across the flat, nested and short shapes.
A body that is not UTF-8 or not a JSON object is marked malformed instead of
failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ANSWERS_TYPE = "array<struct<question:string,answer:string>>"

# Decoded field -> JSON paths in precedence order (flat, nested, short shape).
FIELD_PATHS = {
    "application_id": ("$.application_id", "$.application.id"),
    "board_job_id": ("$.job_id", "$.job.id"),
    "external_id": ("$.external_id", "$.job_reference"),
    "name": ("$.candidate_name", "$.candidate.name", "$.applicant_name"),
    "email": ("$.candidate_email", "$.candidate.email", "$.applicant_email"),
    "phone": ("$.candidate_phone", "$.candidate.phone"),
    "title": ("$.job_title", "$.job.title"),
    "date": ("$.application_date", "$.application.date"),
    "resume_url": ("$.resume_url", "$.candidate.resume_url"),
    "cover_letter": ("$.cover_letter", "$.application.cover_letter"),
}
ANSWER_PATHS = ("$.screening_answers", "$.application.screening_answers")
DECODED_FIELDS = (*FIELD_PATHS, "answers")


def strict_json(spark: SparkSession, text: Column) -> Column:
    """The text as a VARIANT if it is one whole JSON object, else NULL.

    The parser stops after the first value, so the text is parsed as the first of two array elements, the
    second being its own hash: with anything after the object, that element is missing or in another place.
    Repeated keys are valid JSON (the last one counts) and need a session setting.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    both = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), F.md5(text), F.lit('"]')))
    item = lambda k, kind: F.try_variant_get(both, f"$[{k}]", kind)
    alone = (item(1, "string") == F.md5(text)) & item(2, "variant").isNull()
    return F.when(alone & text.rlike(r"^\s*\{"), item(0, "variant"))


def body_text(body: Column) -> Column:
    """The body as text when it is valid UTF-8, else NULL."""
    return F.when(F.is_valid_utf8(body), body.cast("string"))


# Top-level keys of the flat and short shapes, and the nested objects of the nested shape.
TOP_LEVEL_KEYS = ("application_id", "job_id", "external_id", "candidate_name", "candidate_email",
                  "candidate_phone", "job_title", "application_date", "resume_url", "cover_letter",
                  "job_reference", "applicant_name", "applicant_email")
NESTED_KEYS = {"job": ("id", "title"), "candidate": ("name", "email", "phone", "resume_url"),
               "application": ("id", "date", "cover_letter")}


def _struct_type(keys) -> str:
    return "struct<" + ",".join(f"{k}:string" for k in keys) + ">"


def decode_applications(envelopes: DataFrame, keep_body: bool = False,
                        only_when: Column | None = None) -> DataFrame:
    """Typed application rows, one per input envelope row, with a malformed flag.

    The body is parsed once into a VARIANT column; the top-level keys and each
    nested object are then read with one cast each (any JSON value reads as
    text, so a stray type only empties its own object), and the fields take
    the first non-NULL value across the shapes. ``only_when`` limits parsing
    to rows where it holds (others come back malformed), so rejected
    deliveries cost no JSON parsing.
    """
    body = F.col("body") if only_when is None else F.when(only_when, F.col("body"))
    text = body_text(body)
    parsed = envelopes.select(
        "*",
        strict_json(envelopes.sparkSession, text).alias("_payload"),
    )
    v = F.col("_payload")
    parts = parsed.select(
        "*",
        F.try_variant_get(v, "$", _struct_type(TOP_LEVEL_KEYS)).alias("_top"),
        *[F.try_variant_get(v, f"$.{obj}", _struct_type(keys)).alias(f"_{obj}") for obj, keys in NESTED_KEYS.items()],
        F.coalesce(*[F.try_variant_get(v, p, ANSWERS_TYPE) for p in ANSWER_PATHS]).alias("_answers"),
    )
    malformed = F.col("_payload").isNull()

    def field(path: str) -> Column:
        head, _, rest = path[2:].partition(".")
        return F.col(f"_{head}.{rest}") if rest else F.col(f"_top.{head}")

    fields = [F.when(~malformed, F.coalesce(*[field(p) for p in paths])).alias(name)
              for name, paths in FIELD_PATHS.items()]
    fields.append(F.when(~malformed, F.col("_answers")).alias("answers"))
    keep = [c for c in envelopes.columns if (keep_body or c != "body") and c not in DECODED_FIELDS]
    # Filters and joins on a decoded field would be moved below the parsing, with a copy of it for every mention of
    # the field. They stay above a generated row.
    return parts.select(*keep, F.inline(F.array(F.struct(malformed.alias("malformed"), *fields))))
