"""Proposals for the hand-kept table that links CRM customers to application companies."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tenantlens.operators.similar import similar_texts
from tenantlens.sources.tables import SourceTables

LEGAL_FORM = "株式会社"


@F.pandas_udf(StringType())
def comparable_name(names: pd.Series) -> pd.Series:
    """Names without regard to case, character width, blanks and legal form. Spark has no
    Unicode normalisation of its own."""
    def plain(name: str) -> str:
        return "".join(unicodedata.normalize("NFKC", name).lower().split()).replace(LEGAL_FORM, "")

    return names.map(plain, na_action="ignore")


def unlinked_customers(t: SourceTables) -> DataFrame:
    """CRM customers that the link table gives no company: no row, or only unknown names."""
    known = t.crm_id_map.join(t.companies.select(F.col("name").alias("company_name")), "company_name", "left_semi")
    return t.crm_customers.join(known.select(F.col("customer_id").alias("id")), "id", "left_anti")


def build_crm_link_candidates(t: SourceTables, one_in: int = 10) -> DataFrame:
    """Every unlinked customer with every company whose name differs in at most one of
    ``one_in`` characters, for a person to confirm; case, width, blanks and '株式会社' don't
    count. Names are shown as stored."""
    customers = unlinked_customers(t).select(F.col("id").alias("customer_id"), F.col("name").alias("customer_name"),
                                             comparable_name("name").alias("left_text"))
    companies = t.companies.select(F.col("id").alias("company_id"), F.col("name").alias("company_name"),
                                   comparable_name("name").alias("right_text"))
    pairs = similar_texts(customers.select(F.col("left_text").alias("text")), companies.select(F.col("right_text").alias("text")), one_in)
    return (pairs.join(customers, "left_text").join(companies, "right_text")
            .select("customer_id", "customer_name", "company_id", "company_name", "edits"))


def crm_link_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_crm_link_candidates(SourceTables.from_folder(spark, source_dir))
