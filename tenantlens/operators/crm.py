"""CRM record flattening: references, lists and custom fields as columns.

All of it is row-local array and struct work in native expressions; the only
shuffles are the joins to the id map and companies, and the de-duplication of
deal versions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def custom_value(entry: Column, keep_zero: bool = False) -> Column:
    """First of value, text, number, decimalNumber, selectedValue that is set,
    non-empty and non-zero, as text; '' when none is. With ``keep_zero`` a
    number equal to 0 counts as set."""
    def text(c):
        return F.when(c.isNotNull() & (c != ""), c)

    def number(c):
        written = c.cast("string")
        # Large and tiny decimals without an exponent: 12345678.5, not 1.23456785E7.
        plain = F.regexp_replace(c.try_cast("decimal(38,12)").cast("string"), r"(\.\d+?)0+$", "$1")
        return F.when(c.isNotNull() & (F.lit(keep_zero) | (c != 0)),
                      F.when(written.contains("E"), F.coalesce(plain, written)).otherwise(written))

    return F.coalesce(text(entry["value"]), text(entry["text"]), number(entry["number"]),
                      number(entry["decimalNumber"]), text(entry["selectedValue"]), F.lit(""))


def custom_field_map(entries: Column, keep_zero: bool = False) -> Column:
    """map<name, value> of the custom fields; for a repeated name the last entry wins."""
    named = F.filter(entries, lambda x: x["name"].isNotNull())
    last_only = F.filter(named, lambda x, i: ~F.exists(
        F.slice(named, i + 2, F.greatest(F.size(named) - i - 1, F.lit(0))),
        lambda y: y["name"] == x["name"]))
    return F.coalesce(
        F.map_from_entries(F.transform(last_only, lambda x: F.struct(x["name"].alias("key"),
                                                                     custom_value(x, keep_zero).alias("value")))),
        F.create_map().cast("map<string,string>"))


def custom_field_names(df: DataFrame, map_col: str = "custom_fields") -> list[str]:
    """Every custom-field name used in any record, sorted.

    The names are the configured fields of the CRM (a short list that does not
    grow with the records); they are found by a distinct over the map keys,
    which aggregates in every task before the small result reaches the driver."""
    keys = df.select(F.explode(F.map_keys(F.col(map_col))).alias("k")).distinct()
    return sorted(r["k"] for r in keys.collect())


def widen_custom_fields(df: DataFrame, names: list[str] | None = None, map_col: str = "custom_fields",
                        prefix: str = "custom: ") -> DataFrame:
    """Replace the custom-field map by one text column per field name
    (``prefix`` + name, blanks and brackets kept); '' where a record lacks the
    field. ``names`` fixes the columns; by default every name found is used."""
    names = custom_field_names(df, map_col) if names is None else list(names)
    widened = [F.coalesce(F.col(map_col).getItem(n), F.lit("")).alias(prefix + n) for n in names]
    position = df.columns.index(map_col)
    before, after = df.columns[:position], df.columns[position + 1:]
    return df.select(*[F.col(f"`{c}`") for c in before], *widened, *[F.col(f"`{c}`") for c in after])


def joined_names(items: Column, template=None) -> Column:
    """Entries joined by ', ' in order; '' for a NULL or empty list."""
    rendered = F.transform(items, template or (lambda x: x["name"]))
    return F.coalesce(F.array_join(rendered, ", "), F.lit(""))


def stay_entry(x: Column) -> Column:
    """'name (n days)' for one phase-stay entry."""
    return F.concat(x["name"], F.lit(" ("), x["stayDays"].cast("string"), F.lit(" days)"))


def link_companies(df: DataFrame, customer_col: str, id_map: DataFrame, companies: DataFrame) -> DataFrame:
    """Adds linked_company_name (id map by customer id) and linked_company_id
    (company with exactly that name). Repeated map rows or shared names repeat
    the record; no match gives NULL."""
    m = id_map.select(F.col("customer_id").alias("_cust"), F.col("company_name").alias("linked_company_name"))
    c = companies.select(F.col("name").alias("_cname"), F.col("id").alias("linked_company_id"))
    return (df.join(m, F.col(customer_col) == F.col("_cust"), "left")
            .join(c, F.col("linked_company_name") == F.col("_cname"), "left")
            .drop("_cust", "_cname"))


def latest_versions(records: DataFrame, key: str = "id", version_col: str = "updatedAt") -> DataFrame:
    """One record per key: the one with the greatest version instant.

    ``max_by`` is a partial aggregate, so a key with many versions is reduced
    in every task before the shuffle."""
    cols = records.columns
    return (records.withColumn("_v", F.to_timestamp(F.col(version_col)))
            .groupBy(key).agg(F.max_by(F.struct(*[F.col(c) for c in cols]), F.col("_v")).alias("_r"))
            .select("_r.*"))
