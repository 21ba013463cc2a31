"""Personal data in texts, and the words that give it away.

E-mail addresses, IP addresses, card and phone numbers are found by their form. The
words of the same texts may reveal them too: by how often a word shares a text with an
address, against how often it occurs at all, one learns what
share of the address's information the word discloses (pointwise mutual information
over the address's own). Words above a threshold are generalised, words near
certainty removed, wherever they occur, also in texts without the address.

All of it is DataFrame operations. Positions are code points.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tenantlens.session import materialize

KINDS = ("email", "ip", "card", "phone")
CONTEXT = 60  # characters on either side that tell a copied passage from a new one
DOUBT = 0.05  # chance that any word of the corpus passes as revealing an address by accident
GENERALISE, REMOVE = 0.6, 0.85
WORD = r"[^\x20\x09-\x0D]+"
WHOLE_WORD = r"(?<![^\x20\x09-\x0D])(?:", r")(?![^\x20\x09-\x0D])"
BROADCAST_ROWS = 500_000

# Stands in for separators within a match, so that patterns repeat single characters
# only: repeated groups overflow the stack of Java's matcher on long texts.
_JOINT = "\uffff"
_LOCAL = rf"[A-Za-z0-9._%+\-{_JOINT}]"
_PATTERNS = {
    "email": rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]+{_JOINT}[A-Za-z0-9{_JOINT}-]+",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": rf"(?<![0-9{_JOINT}])[0-9][0-9{_JOINT}]++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_JOINTS = {"email": r"(?<=[A-Za-z0-9-])\.(?=[A-Za-z0-9-])", "card": r"(?<=[0-9])[\x20-](?=[0-9])"}
# Texts without these hold no match and skip the search.
_HINTS = {"email": "@[A-Za-z0-9-]", "ip": r"[0-9]\.[0-9]", "card": r"[0-9](?:[\x20-]?[0-9]){15}", "phone": r"\+[0-9]"}
_PART = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
SPAN = "array<struct<start:int,end:int,value:string>>"


def matches(text: Column, pattern: str) -> Column:
    """Start, end and value of each match, from the lengths of matches and gaps."""
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))
    start = lambda s, p: s["at"] + F.char_length(p["gap"])

    def step(s: Column, p: Column) -> Column:
        end = start(s, p) + F.char_length(p["match"])
        one = F.array(F.struct(start(s, p).alias("start"), end.alias("end"), p["match"].alias("value"))).cast(SPAN)
        return F.when(p["match"].isNull(), s).otherwise(F.struct(end.alias("at"), F.concat(s["found"], one).alias("found")))

    return F.aggregate(parts, F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("found")), step, lambda s: s["found"])


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    return {"email": F.lit(True), "ip": value.rlike(rf"^{_PART}(?:\.{_PART}){{3}}$"),
            "card": F.char_length(digits).between(16, 19) & F.when(F.char_length(digits) <= 19, F.call_function("luhn_check", digits)).otherwise(False),
            "phone": F.char_length(digits).between(8, 15)}[kind]


def personal_spans(text: str, kind: str) -> Column:
    """Spans of one kind of personal data in column ``text``."""
    source = F.col(text)
    if kind in _JOINTS:
        source = F.regexp_replace(F.translate(source, _JOINT, "\ufffe"), _JOINTS[kind], _JOINT)
    found = F.filter(matches(source, _PATTERNS[kind]), lambda s: _valid(kind, s["value"]))
    return F.when(F.col(text).rlike(_HINTS[kind]), found).otherwise(F.array().cast(SPAN))


def row_key() -> Column:
    """Tells rows apart that share an id; equal rows hold equal spans."""
    return F.xxhash64("doc_id", "text")


def _words(text: Column) -> Column:
    return F.explode(F.array_distinct(F.regexp_extract_all(text, F.lit(WORD), F.lit(0))))


def _beyond_chance(hits: Column, tries: Column, chance: Column, vocabulary: int) -> Column:
    """Whether the lower confidence bound of the disclosed share is above zero: a word in
    ``tries`` texts meets an entity, which is in a part ``chance`` of all texts, ``hits`` times
    (Chernoff's bound, for as many words as the corpus has)."""
    rate = hits / tries
    missed = F.when(hits < tries, (1 - rate) * F.log((1 - rate) / (1 - chance))).otherwise(0.0)
    return (rate > chance) & (tries * (rate * F.log(rate / chance) + missed) >= math.log(max(vocabulary, 1) / DOUBT))


def revealing_terms(docs: DataFrame, found: DataFrame) -> DataFrame:
    """Words that disclose much of an entity they share texts with: ``term`` and ``share``,
    the largest part of an entity's information they give away."""
    spans = found.select("row_key", F.explode(F.concat(*KINDS)).alias("span"))
    texts = docs.select(row_key().alias("row_key"), "text").filter(F.concat_ws("", "text").rlike("|".join(_HINTS.values()))).dropDuplicates(["row_key"])
    left = F.greatest(F.col("span.start") - CONTEXT, F.lit(0))
    held = materialize(spans.join(texts, "row_key")
                       .select("row_key", F.lower("span.value").alias("entity"), F.xxhash64(F.substring("text", left + 1, F.col("span.start") - left)).alias("before"),
                               F.xxhash64(F.substring("text", F.col("span.end") + 1, F.lit(CONTEXT))).alias("after")).dropDuplicates(["entity", "row_key"]))
    # Texts that repeat what stands before or after the entity are copies, no new evidence.
    own = (held.groupBy("entity", "before").agg(F.min(F.struct("row_key", "after")).alias("first"))
           .groupBy("entity", "first.after").agg(F.min("first.row_key").alias("row_key")).select("entity", "row_key", F.lit(1).alias("own")))
    # Every word of a single text shares it with the entity: only a second one is evidence.
    often = own.groupBy("entity").agg(F.count("*").alias("n")).filter("n > 1").select("entity")
    together = materialize(held.join(often, "entity").join(own, ["entity", "row_key"], "left").select("entity", "row_key", "own")
                           .join(texts.select("row_key", _words(F.lower("text")).alias("term")), "row_key")
                           .groupBy("entity", "term").agg(F.count("*").alias("together"), F.sum("own").alias("contexts")).filter("contexts > 1"))
    terms = together.select("term").distinct()
    every = docs.select(_words(F.lower("text")).alias("term"))
    in_docs = every.join(F.broadcast(terms) if terms.count() <= BROADCAST_ROWS else terms, "term").groupBy("term").agg(F.count("*").alias("term_rows"))
    entities = held.groupBy("entity").agg(F.count("*").alias("entity_rows"))
    total = F.lit(float(docs.count()))
    vocabulary = every.agg(F.approx_count_distinct("term")).first()[0]
    share = F.log(total * F.col("together") / (F.col("term_rows") * F.col("entity_rows"))) / F.log(total / F.col("entity_rows"))
    return (together.join(in_docs, "term").join(entities, "entity").filter(F.col("entity_rows") < total)
            .filter(_beyond_chance(F.col("contexts"), F.col("term_rows") - F.col("together") + F.col("contexts"), F.col("entity_rows") / total, vocabulary))
            .select("term", share.alias("share")).filter(F.col("share") >= GENERALISE).groupBy("term").agg(F.max("share").alias("share")))


def _occurrences(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Where ``terms`` stand in all texts: ``row_key``, ``generalised`` and ``removed``."""
    terms = materialize(terms)
    texts = docs.select(row_key().alias("row_key"), "text")
    form = F.regexp_replace("form", r"([\x21-\x2F\x3A-\x40\x5B-\x60\x7B-\x7E])", r"\\$1")
    forms = (texts.select("row_key", _words(F.col("text")).alias("form")).withColumn("term", F.lower("form"))
             .join(F.broadcast(terms) if terms.count() <= BROADCAST_ROWS else terms, "term")
             .groupBy("row_key").agg(F.collect_set(F.when(F.col("share") < REMOVE, form)).alias("generalised"),
                                     F.collect_set(F.when(F.col("share") >= REMOVE, form)).alias("removed")))
    places = lambda c: F.when(F.size(f"forms.{c}") > 0, F.transform(
        matches(F.col("text"), F.concat(F.lit(WHOLE_WORD[0]), F.array_join(f"forms.{c}", "|"), F.lit(WHOLE_WORD[1]))),
        lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit("").alias("value"))))
    return (texts.join(forms.select("row_key", F.struct("generalised", "removed").alias("forms")), "row_key").dropDuplicates(["row_key"])
            .select("row_key", *(places(c).alias(c) for c in ("generalised", "removed"))))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``row_key``, an array of spans for each kind, and
    ``generalised`` and ``removed`` terms. Null texts hold nothing."""
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    read = docs.select("doc_id", row_key().alias("row_key"), F.coalesce("text", F.lit("")).alias("text"))
    found = materialize(read.select("doc_id", "row_key", *(personal_spans("text", k).alias(k) for k in KINDS)))
    some = found.filter(F.size(F.concat(*KINDS)) > 0).dropDuplicates(["row_key"])
    terms = _occurrences(docs, revealing_terms(docs, some))
    outside = lambda t: ~F.exists(F.concat(*KINDS), lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"]))
    return found.join(terms, "row_key", "left").withColumns({c: F.coalesce(F.filter(c, outside), F.array().cast(SPAN)) for c in ("generalised", "removed")})


def sanitised(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data replaced by its kind, revealing terms by ``[TERM]`` or nothing."""
    found = find_personal_data(docs).dropDuplicates(["row_key"]).drop("doc_id")
    marks = F.sort_array(F.concat(*(F.transform(k, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit(mark).alias("mark")))
                                    for k, mark in [*((k, f"[{k.upper()}]") for k in KINDS), ("generalised", "[TERM]"), ("removed", "")])))

    def step(s: Column, m: Column) -> Column:
        text = F.concat(s["text"], F.substring("text", s["at"] + 1, m["start"] - s["at"]), m["mark"])
        return F.when(m["start"] >= s["at"], F.struct(m["end"].alias("at"), text.alias("text"))).otherwise(
            F.struct(F.greatest(s["at"], m["end"]).alias("at"), s["text"].alias("text")))

    cleaned = F.aggregate("_marks", F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), step,
                          lambda s: F.concat(s["text"], F.substring("text", s["at"] + 1, F.char_length("text"))))
    marked = found.select(F.col("row_key").alias("_key"), marks.alias("_marks"))
    return docs.join(marked, row_key() == F.col("_key")).withColumn("text", cleaned).select(docs.columns)


def _listed(kinds) -> Column:
    return F.array_join(F.concat(*(F.transform(column, lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"])) for column, kind in kinds)), ",")


def personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data and revealing terms in all ``documents``."""
    found = find_personal_data(spark.read.parquet(f"{source_dir}/documents.parquet"))
    base = [(k, k) for k in KINDS]
    return found.select("doc_id", *(F.size(k).cast("bigint").alias(f"n_{k}") for k in KINDS), F.sha2(_listed(base), 256).alias("base_sha256"),
                        _listed([*base, ("generalised", "term"), ("removed", "removed_term")]).alias("spans"))
