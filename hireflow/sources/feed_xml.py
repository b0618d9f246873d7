"""XML job-board feed: sharded writer, reader and structure audit.

A feed is one ``source`` document with ``publisher``, ``publisherurl`` and
``lastBuildDate`` headers followed by ``job`` elements. The writer makes each
partition a complete document: job elements are serialized by native string
expressions and one Arrow pass per partition adds the header and footer lines,
so nothing is collected to the driver. The reader parses documents with
Spark's XML support (``from_xml``); documents that are not well-formed come
back as corrupt records instead of failing the job.
"""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hireflow.functions.columns import xml_element, xml_text
from hireflow.schemas import FEED_FIELDS, REQUIRED_FEED_FIELDS

ROOT_TAG = "source"
HEADER_FIELDS = ("publisher", "publisherurl", "lastBuildDate")
JOB_FIELDS = FEED_FIELDS
_OPTIONAL = ("salary", "category", "experience")

_JOB_STRUCT = ",".join(f"{f}:string" for f in JOB_FIELDS)
_DOC_SCHEMA = (
    ", ".join(f"{h} string" for h in HEADER_FIELDS)
    + f", job array<struct<{_JOB_STRUCT}>>, _corrupt_record string"
)
_XML_OPTIONS = {"mode": "PERMISSIVE", "ignoreSurroundingSpaces": "false",
                "columnNameOfCorruptRecord": "_corrupt_record"}
_ROOT_PATTERN = r"^\s*(?:<\?xml[^>]*\?>\s*)?(?:<!--(?s:.*?)-->\s*)*<([A-Za-z_][\w.:-]*)"


# English day and month abbreviations of RFC 822 dates.
_DAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")
_MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")


def rfc822(ts: dt.datetime) -> str:
    """Same text as ``feed_date`` for a driver-side constant such as the build date."""
    return (f"{_DAYS[ts.weekday()]}, {ts.day:02d} {_MONTHS[ts.month - 1]} {ts.year:04d} "
            f"{ts.hour:02d}:{ts.minute:02d}:{ts.second:02d} GMT")


def job_element(rows: DataFrame) -> Column:
    """One '<job>…</job>' line per feed row; optional fields only when present."""
    parts = []
    for f in JOB_FIELDS:
        if f not in rows.columns:
            continue
        parts.append(xml_element(f, F.col(f)))
    return F.concat(F.lit("<job>"), *parts, F.lit("</job>"))


def _header_lines(publisher: str, publisher_url: str, build_date: str) -> list[str]:
    esc = lambda s: s.replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;")
    return [
        '<?xml version="1.0" encoding="UTF-8"?>',
        f"<{ROOT_TAG}>",
        f"<publisher>{esc(publisher)}</publisher>",
        f"<publisherurl>{esc(publisher_url)}</publisherurl>",
        f"<lastBuildDate>{esc(build_date)}</lastBuildDate>",
    ]


def _document_wrapper(header: list[str], footer: str):
    def lines(values):
        return pa.RecordBatch.from_arrays([pa.array(values, pa.large_string())], names=["value"])

    def wrap(batches):
        yield lines(header)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.large_string())], names=["value"])
        yield lines([footer])
    return wrap


def write_feed(
    spark: SparkSession,
    feed: DataFrame,
    folder: str,
    publisher: str,
    publisher_url: str,
    as_of: dt.datetime,
    documents: int | None = None,
) -> DataFrame:
    """Write feed rows as complete XML documents into a new folder.

    Each partition becomes one document (pass ``documents`` to choose how
    many); empty partitions still write a header-only feed. Returns one row
    per written document: its path and job count.
    """
    build_date = rfc822(as_of)
    header, footer = _header_lines(publisher, publisher_url, build_date), f"</{ROOT_TAG}>"
    lines = feed.select(job_element(feed).alias("value"))
    if documents is not None:
        lines = lines.repartition(documents)
    wrapped = lines.mapInArrow(_document_wrapper(header, footer), "value string")
    wrapped.write.mode("errorifexists").option("maxRecordsPerFile", 0).text(folder)
    if not _keep_documents(spark, folder):
        # An empty input has no partitions to wrap: write the header-only feed.
        (spark.createDataFrame([(line,) for line in [*header, footer]], "value string").coalesce(1)
         .write.mode("append").text(folder))
    return written_documents(spark, folder)


def _keep_documents(spark: SparkSession, folder: str) -> bool:
    """Drop empty part files this write produced; report whether any document remains."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    kept = False
    for st in fs.listStatus(root):
        name = str(st.getPath().getName())
        if not name.startswith("part-"):
            continue
        if st.getLen() == 0:
            fs.delete(st.getPath(), False)
        else:
            kept = True
    return kept


def written_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per written document: path and number of job elements."""
    text = spark.read.text(folder).select(F.col("_metadata.file_path").alias("path"), "value")
    return text.groupBy("path").agg(
        F.count_if(F.col("value").startswith("<job>")).alias("jobs"))


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Feed files of a folder as (path, xml) rows, one per document."""
    return spark.read.text(folder, wholetext=True).select(
        F.col("_metadata.file_path").alias("path"), F.col("value").alias("xml"))


def read_written_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """Jobs of the feed documents in a folder, read job by job, so a large document is never one row."""
    schema = ", ".join(f"{f} string" for f in JOB_FIELDS)
    return spark.read.schema(schema).options(rowTag="job", ignoreSurroundingSpaces="false").xml(folder)


def _parsed(docs: DataFrame) -> DataFrame:
    return docs.select(
        "*",
        F.from_xml(F.col("xml"), _DOC_SCHEMA, _XML_OPTIONS).alias("doc"),
        F.regexp_extract(F.col("xml"), _ROOT_PATTERN, 1).alias("root_tag"),
    ).withColumn(
        "well_formed",
        F.col("xml").isNotNull() & F.col("doc").isNotNull() & F.col("doc._corrupt_record").isNull()
        & (F.col("root_tag") != ""),
    )


def strip_cdata(c: Column) -> Column:
    """'<![CDATA[x]]>' (as literal text) becomes x; other values are unchanged."""
    inner = F.regexp_extract(c, r"(?s)^<!\[CDATA\[(.*)\]\]>$", 1)
    return F.when(c.rlike(r"(?s)^<!\[CDATA\[.*\]\]>$"), inner).otherwise(c)


def read_feed(docs: DataFrame) -> DataFrame:
    """One row per job element of each well-formed document, with per-document counts."""
    parsed = _parsed(docs).where("well_formed")
    jobs = parsed.select(
        "path",
        F.coalesce(F.size("doc.job"), F.lit(0)).cast("bigint").alias("jobs"),
        F.octet_length("xml").cast("bigint").alias("bytes"),
        F.explode("doc.job").alias("j"),
    )
    return jobs.select("path", "jobs", "bytes",
                       *[strip_cdata(F.col(f"j.{f}")).alias(f) for f in JOB_FIELDS])


def audit_feeds(docs: DataFrame) -> DataFrame:
    """Twelve structure checks per document; five apply to a feed without jobs."""
    p = _parsed(docs)
    job_count = F.coalesce(F.size("doc.job"), F.lit(0))
    header_checks = [F.col(f"doc.{h}").isNotNull() for h in HEADER_FIELDS]
    def present(field: str):
        return lambda j: j[field].isNotNull()

    field_checks = [
        F.coalesce(F.forall("doc.job", present(f)), F.lit(False)) for f in REQUIRED_FEED_FIELDS
    ]
    checks = [F.col("root_tag") == ROOT_TAG, *header_checks, job_count > 0]
    passed_first = sum(c.cast("int") for c in checks)
    passed_fields = sum(c.cast("int") for c in field_checks)
    wf = F.col("well_formed")
    passed = F.when(~wf, F.lit(0)).when(job_count == 0, passed_first).otherwise(passed_first + passed_fields)
    total = F.when(wf & (job_count == 0), F.lit(5)).otherwise(F.lit(12))
    return p.select(
        "path",
        wf.alias("parsed"),
        F.when(wf, job_count).otherwise(F.lit(0)).cast("bigint").alias("jobs"),
        passed.cast("int").alias("passed"),
        total.cast("int").alias("total"),
    ).withColumn("ok", F.col("passed") == F.col("total"))


def current_feed(docs: DataFrame) -> DataFrame:
    """Jobs of the newest well-formed document (greatest fetched_at, then path)."""
    newest = (
        _parsed(docs).where("well_formed")
        .agg(F.max(F.struct("fetched_at", "path")).alias("m"))
        .select(F.col("m.path").alias("path"))
    )
    return read_feed(docs.join(newest, "path", "left_semi"))


def feed_changes(docs: DataFrame) -> DataFrame:
    """Jobs added, removed or changed between the two newest well-formed documents.

    Documents are ordered by fetched_at, then path. A job is keyed by its
    referencenumber; unchanged jobs give no row.
    """
    newest_first = [F.desc("fetched_at"), F.desc("path")]
    ranked = (_parsed(docs).where(F.col("well_formed") & F.col("path").isNotNull())
              .groupBy("path").agg(F.max("fetched_at").alias("fetched_at"))
              .orderBy(*newest_first).limit(2)
              .select("path", F.row_number().over(Window.orderBy(*newest_first)).alias("age")))
    jobs = read_feed(docs.join(ranked, "path", "left_semi")).join(ranked, "path")
    fields = [f for f in JOB_FIELDS if f != "referencenumber"]
    state = F.struct(*[F.col(f) for f in fields])
    per_doc = jobs.groupBy("referencenumber").agg(
        F.max(F.when(F.col("age") == 1, state)).alias("new"),
        F.max(F.when(F.col("age") == 2, state)).alias("old"),
        F.max(F.when(F.col("age") == 1, True)).alias("in_new"),
        F.max(F.when(F.col("age") == 2, True)).alias("in_old"),
    )
    change = (F.when(F.col("in_new") & F.col("in_old").isNull(), F.lit("added"))
              .when(F.col("in_old") & F.col("in_new").isNull(), F.lit("removed"))
              .when(~F.col("new").eqNullSafe(F.col("old")), F.lit("changed")))
    return per_doc.select(
        "referencenumber", change.alias("change"),
        F.coalesce(F.col("new.title"), F.col("old.title")).alias("title"),
    ).where(F.col("change").isNotNull())


__all__ = ["write_feed", "read_feed", "audit_feeds", "current_feed", "read_documents",
           "written_documents", "xml_text"]
