"""Colour and importance labels with their Japanese and English names.

Translations live in an array per label, so the languages are picked with
array functions on each row; no explode, join or pivot is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlens.session import scratch_path
from tenantlens.sources.tables import SourceTables


def name_in(names: Column, language: str) -> Column:
    """The name of the entry with ``language``; NULL if none."""
    return F.try_element_at(F.filter(names, lambda x: x["language"] == language), F.lit(1))["name"]


def has_repeated_language(names: Column) -> Column:
    """True when a (non-NULL) language occurs twice in one label's names."""
    langs = F.filter(F.transform(names, lambda x: x["language"]), lambda lang: lang.isNotNull())
    return F.coalesce(F.size(F.array_distinct(langs)) < F.size(langs), F.lit(False))


def build_color_label_master(t: SourceTables) -> DataFrame:
    """One row per valid label with its company, colour and ja/en names."""
    companies = t.companies.select(F.col("id").alias("company_id"), F.col("name").alias("company_name"))
    labels = t.color_labels.where(~has_repeated_language(F.col("names")))
    return (labels.join(companies, "company_id", "left")
            .select("company_id", "company_name", "category", F.col("id").alias("label_id"), "color",
                    name_in(F.col("names"), "ja").alias("name_ja"), name_in(F.col("names"), "en").alias("name_en")))


def color_label_master(spark: SparkSession, source_dir: str, rejected_path: str | None = None) -> DataFrame:
    """The label master. Labels rejected for a repeated translation are written
    as their own report at ``rejected_path`` (a new folder under the shared
    working folder when not given) so they can be fixed at the source."""
    t = SourceTables.from_folder(spark, source_dir)
    build_rejected_color_labels(t).write.mode("overwrite").parquet(
        rejected_path or scratch_path(spark, "rejected_color_labels"))
    return build_color_label_master(t)


def build_rejected_color_labels(t: SourceTables) -> DataFrame:
    """Labels rejected because a language is given twice: id, category, company, names."""
    return (t.color_labels.where(has_repeated_language(F.col("names")))
            .select(F.col("id").alias("label_id"), "category", "company_id", "names"))


def rejected_color_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_rejected_color_labels(SourceTables.from_folder(spark, source_dir))
