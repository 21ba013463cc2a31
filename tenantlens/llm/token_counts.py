"""Token counts of every prefix of a text, for a byte-level byte-pair vocabulary.

The last token of an encoded text decides what may stand before it: a token sequence is
the encoding of its text exactly if every two neighbours are the encoding of theirs. So
the encoding of each prefix ends in the one token that fits behind the encoding of what
precedes it, and its count is that prefix's count plus one. One pass over a text thus
gives the exact count at every character, and questions about budgets and truncation
are answered from the stored counts, without encoding anything again.

Texts are first cut where the tokenizer never joins across. Most of these units repeat,
so each task keeps the counts of those it has seen.
"""

from __future__ import annotations

import json
import os
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, functions as F

LIMIT = 1024
KEPT = 400_000  # units and token pairs a task remembers before it starts afresh
LONGEST_KEPT = 64  # characters; longer units hardly repeat

# White space and what follows it, so that a prefix ending within a unit depends on that
# unit alone. An English contraction stands apart unless a blank precedes it.
CONTRACTION = "'(?:[stmd]|re|ve|ll)"
UNIT = regex.compile(rf"\s*(?:(?<! ){CONTRACTION}|\p{{L}}+|\p{{N}}+|[^\s\p{{L}}\p{{N}}]+)|\s+")
SHORT_FORM = regex.compile(CONTRACTION)

COUNTS = "doc_id bigint, n_bytes bigint, n_tokens bigint"


def _byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in vocabulary files: visible Latin-1 characters for
    themselves, the other bytes in order from U+0100 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(others)}


class _Memory(dict):
    """Remembers what ``find`` gives, up to ``KEPT`` entries."""

    def __init__(self, find):
        self.find = find

    def __missing__(self, key):
        if len(self) >= KEPT:
            self.clear()
        found = self.find(key)
        if isinstance(key, int) or len(key) <= LONGEST_KEPT:
            self[key] = found
        return found


class PrefixCounter:
    """Counts tokens as the tokenizer in ``definition`` does, the text of its JSON file."""

    def __init__(self, definition: str):
        parts = json.loads(definition)
        model, cut = parts["model"], parts["pre_tokenizer"] or {}
        plain = not any(model.get(x) for x in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"))
        if not (model["type"] == "BPE" and plain and parts["normalizer"] is None and cut.get("type") == "ByteLevel"
                and cut.get("use_regex", True) and not cut["add_prefix_space"]):
            raise ValueError("only byte-level byte-pair tokenizers without a normalizer are supported")
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in parts["added_tokens"]):
            raise ValueError("added tokens that take in their surroundings are not supported")
        letters = _byte_letters()
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        self.tokens = {bytes([b]): b for b in range(256)}  # numbered in the order of merging
        self.halves, self.merged = [(0, 0)] * 256, {}
        for pair in pairs:
            left, right = (bytes(letters[c] for c in side) for side in pair)
            self.halves.append((self.tokens[left], self.tokens[right]))
            self.merged[self.tokens[left] << 32 | self.tokens[right]] = self.tokens[left + right] = len(self.tokens)
        if len(self.tokens) < len(self.halves):
            raise ValueError("a token that two merges give is not supported")
        added = sorted((t["content"] for t in parts["added_tokens"]), key=len, reverse=True)
        self.added = regex.compile("|".join(map(regex.escape, added))) if added else None
        self.neighbours = _Memory(self._fit)
        self.units = _Memory(self._unit_steps)

    def _fit(self, pair: int) -> bool:
        """Whether two tokens, numbered in one integer, are the encoding of their joined bytes.

        Goes back in time: the token merged last is taken apart, and what then touched must
        not have been merged earlier. Of equal merges, the one further left comes first."""
        a, b, before = pair >> 32, pair & 0xFFFFFFFF, len(self.halves)
        while self.merged.get(a << 32 | b, before) >= before:
            if a < 256 and b < 256:
                return True
            if a > b:
                before, a = a, self.halves[a][1]
            else:
                before, b = b + 1, self.halves[b][0]
        return False

    def _piece(self, text: str) -> list[int]:
        """Token counts of the prefixes of a text that the tokenizer doesn't cut."""
        data, number, fit = text.encode(), self.tokens.get, self.neighbours
        last, counts = [0], [0]
        for end in range(1, len(data) + 1):
            start = end - 1
            token = number(data[start:end])
            while token is None or (start and not fit[last[start] | token]):
                start -= 1
                token = number(data[start:end])
            last.append(token << 32)
            counts.append(counts[start] + 1)
        if len(data) == len(text):
            return counts[1:]
        return [counts[i] for i in range(1, len(data) + 1) if i == len(data) or data[i] & 0xC0 != 0x80]

    def _unit_steps(self, unit: str) -> bytes:
        word = unit.lstrip() if unit[0].isspace() else unit
        blanks = unit[:len(unit) - len(word)]
        if not word or (blanks in ("", " ") and word[0] != "'"):
            counts = self._piece(unit)
        else:
            counts = self._piece(blanks) if blanks else []
            if blanks.endswith(" "):  # the word takes the last blank with it
                before = counts[-2] if len(blanks) > 1 else 0
                counts += [before + c for c in self._piece(" " + word)[1:]]
            else:
                before = (counts[-2] if len(blanks) > 1 else 0) + (self._piece(blanks[-1])[-1] if blanks else 0)
                mine = self._piece(word)
                if SHORT_FORM.fullmatch(word):  # until it is complete, its letters stand apart
                    mine = [*range(1, len(word)), mine[-1]]
                counts += [before + c for c in mine]
        return array("i", [b - a for a, b in zip([0, *counts], counts)]).tobytes()

    def _plain(self, text: str) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.units.__getitem__, UNIT.findall(text))), np.int32)

    def steps(self, text: str) -> np.ndarray:
        """By how much each character changes the token count of the text up to it."""
        if self.added is None or not self.added.search(text):
            return self._plain(text)
        out, at = [], 0
        for found in self.added.finditer(text):
            # Until its last character, an added token is ordinary text.
            own = self._plain(text[at:found.end() - 1])
            before = int(own[:found.start() - at].sum())
            out += [own, np.array([before + 1 - own.sum()], np.int32)]
            at = found.end()
        return np.concatenate([*out, self._plain(text[at:])]).astype(np.int32)


@lru_cache(maxsize=2)
def _counter(definition: str) -> PrefixCounter:
    return PrefixCounter(definition)


def token_prefixes(docs: DataFrame, tokenizer: str, keep_steps: bool = True) -> DataFrame:
    """One row per document: its bytes in UTF-8, its tokens and, with ``keep_steps``, the
    change of the token count at each character as 32-bit integers (``steps``).

    ``tokenizer`` is the path of a tokenizer's JSON file, read where the job is started.
    Its added tokens count as one wherever they stand; none is put before or after a text.
    Null and empty texts have no tokens, repeated rows and ids give a row each, and other
    columns are ignored."""
    with open(tokenizer, encoding="utf-8") as handle:
        definition = handle.read()

    def run(batches):
        counter = _counter(definition)
        for batch in batches:
            sizes, totals, steps = [], [], []
            for text in batch["text"]:
                text = text.as_py() or ""
                found = counter.steps(text)
                sizes.append(len(text.encode()))
                totals.append(int(found.sum()))
                if keep_steps:
                    steps.append(found.tobytes())
            out = {"doc_id": batch["doc_id"], "n_bytes": pa.array(sizes, pa.int64()), "n_tokens": pa.array(totals, pa.int64())}
            yield pa.record_batch(out | ({"steps": pa.array(steps, pa.binary())} if keep_steps else {}))

    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(run, COUNTS + (", steps binary" if keep_steps else ""))


def truncation_points(prefixes: DataFrame, budgets: list[int]) -> DataFrame:
    """For each document of ``token_prefixes`` and each budget, ``n_chars``: the most
    characters from its start that take no more tokens than the budget."""
    def run(batches):
        for batch in batches:
            ids, limits, chars = [], [], []
            for doc_id, steps in zip(batch["doc_id"].to_pylist(), batch["steps"]):
                counts = np.cumsum(np.frombuffer(steps.as_py(), np.int32), dtype=np.int64)
                for budget in budgets:
                    within = np.flatnonzero(counts <= budget)
                    ids.append(doc_id)
                    limits.append(budget)
                    chars.append(int(within[-1]) + 1 if len(within) else 0)
            yield pa.record_batch({"doc_id": pa.array(ids, pa.int64()), "budget": pa.array(limits, pa.int64()), "n_chars": pa.array(chars, pa.int64())})

    return prefixes.select("doc_id", "steps").mapInArrow(run, "doc_id bigint, budget bigint, n_chars bigint")


def document_tokens(spark: SparkSession, source_dir: str, tokenizer: str | None = None, limit: int = LIMIT) -> DataFrame:
    """Bytes and tokens of all ``documents``, and which of them exceed ``limit`` tokens.
    The tokenizer defaults to ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = token_prefixes(spark.read.parquet(f"{source_dir}/documents.parquet"), path, keep_steps=False)
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
