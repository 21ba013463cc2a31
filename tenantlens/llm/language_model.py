"""How likely a language model finds each document.

A small causal self-attention model, trained here in numpy on subword ids, reads each
text in overlapping windows. A window's first tokens only give context, except at the
start of a text, so every token is scored once, with earlier tokens to attend to.

The model predicts one of ``CLASSES`` groups of subwords of about equal frequency;
within its group a subword has its share of the training tokens, as often as it follows
the subword before it. Both together are a distribution over the whole vocabulary, at a
cost that lets every text be scored. Groups, shares and attention weights come from all
training documents: the weights start from a few windows, then every task learns from each
token of its texts, and the tasks' weights are averaged.

Beside it stands the unigram score of each text from word counts over all training
documents. Counts of words and of pairs of subwords are exchanged between blocks of
documents, so no task holds those of the whole corpus.
"""

from __future__ import annotations

import base64
import os
import re
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, SparkSession, functions as F

from tenantlens.llm.blocks import finish, in_blocks, merge, summarise, summed, totals
from tenantlens.llm.samples import held_out
from tenantlens.llm.textbytes import SPACES, find_words, hash_ranges, hash_words, mix, slices
from tenantlens.session import materialize

FOLDS = 10
SMOOTHING = 0.1
PRIOR = 3  # tokens that a subword's share regardless of the one before it counts for
PAIRS = np.uint64(1 << 63)  # keys of pairs of subwords lie above it, those of words below
CLASSES = 64
WIDTH = 16
WINDOW = 32
STRIDE = 24
STEPS, STEP_WINDOWS, FIRST_RATE = 1600, 64, 0.01  # to find the weights that all tasks start from
FIRST_WINDOWS = 25_600
LATER_WINDOWS, LATER_RATE = 256, 0.002  # of each step over all training texts
SCALE = np.float32(WIDTH ** -0.5)  # of attention scores
LARGEST = np.float32(40)  # bound of logits and attention scores, so that their exponentials stay finite
BATCH = 64  # windows; their arrays fit a core's cache
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END = np.uint64(0)  # hash of the token that ends a text
OTHER_SPACE = re.compile(r"\s")
SCHEMA = ("doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
          "base_score double, score double")


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("subwords", pat_str=PATTERN, mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs}, special_tokens={})


@lru_cache(maxsize=2)
def _sizes(encoding: tiktoken.Encoding) -> np.ndarray:
    """Bytes of each subword."""
    sizes = np.zeros(encoding.n_vocab, np.int64)
    for value in encoding.token_byte_values():
        sizes[encoding.encode_single_token(value)] = len(value)
    return sizes


def encode_words(texts: list[str], encoding: tiktoken.Encoding) -> tuple[np.ndarray, np.ndarray]:
    """Subword ids of all words, each with a space before it, and how many each word has.

    No subword reaches over a space into the next word, so all words are encoded as one
    text and told apart by length. Only beside white space of other kinds could one do so:
    words that hold some are encoded one by one."""
    odd = np.array([OTHER_SPACE.search(t) is not None for t in texts], bool)
    alone = {i: encoding.encode_ordinary(" " + texts[i]) for i in np.flatnonzero(odd)}
    plain = [t for t, other in zip(texts, odd) if not other]
    ids = np.array(encoding.encode_ordinary(" " + " ".join(plain)) if plain else [], np.int64)
    ends = np.cumsum([len(t.encode()) + 1 for t in plain], dtype=np.int64)
    counts = np.zeros(len(texts), np.int64)
    counts[~odd] = np.diff(np.searchsorted(np.cumsum(_sizes(encoding)[ids]), ends, side="right"), prepend=0)
    if alone:
        at = np.concatenate([[0], np.cumsum(counts)])
        ids = np.insert(ids, np.repeat(at[list(alone)], [len(c) for c in alone.values()]), np.concatenate(list(alone.values())))
        counts[list(alone)] = [len(c) for c in alone.values()]
    return ids, counts


def subwords(column, ranks: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Subword ids of all texts with A-Z in lower case, each text closed by an end token, and
    how many each text has. Every different word is encoded once."""
    encoding, words = _encoding(ranks), find_words(column, SPACES)
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    words.data = table[words.data]
    _, example, key = np.unique(hash_words(words), return_index=True, return_inverse=True)
    data = words.data.tobytes()
    texts = [data[a:b].decode(errors="replace") for a, b in zip(words.start[example].tolist(), words.end[example].tolist())]
    flat, sizes = encode_words(texts, encoding)
    flat, sizes = np.concatenate([[encoding.n_vocab], flat]), np.concatenate([[1], sizes])
    ends = np.cumsum(words.per_row())
    word = np.insert(key + 1, ends, 0)
    row = np.insert(words.row, ends, np.arange(words.rows))
    size = sizes[word]
    first = np.repeat((np.cumsum(sizes) - sizes)[word] - (np.cumsum(size) - size), size)
    return flat[first + np.arange(len(first))], np.bincount(row, size, minlength=words.rows).astype(np.int64)


def encoded(docs: DataFrame, ranks: bytes, folds: int = FOLDS) -> DataFrame:
    """``doc_id``, ``held_out`` and the subword ids of each text, as packed integers. They
    tell its words apart, so nothing else has to read the texts."""
    end = _encoding(ranks).n_vocab
    shared_ranks = docs.sparkSession.sparkContext.broadcast(ranks)

    def read(batches):
        for batch in batches:
            for part in slices(batch):
                ids, lengths = subwords(part["text"], shared_ranks.value)
                texts = np.split(ids.astype(np.min_scalar_type(end)), np.cumsum(lengths)[:-1])
                yield pa.record_batch({"doc_id": part["doc_id"], "held_out": part["held_out"], "ids": pa.array([x.tobytes() for x in texts], pa.binary())})

    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), held_out(folds).alias("held_out"), F.col("text").cast("string").alias("text"))
    return materialize(docs.mapInArrow(read, "doc_id bigint, held_out boolean, ids binary"))


def unpacked(column, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The subword ids of ``encoded`` texts, end to end, and how many each text has."""
    kind = np.min_scalar_type(end)
    lengths = pc.binary_length(column).to_numpy().astype(np.int64) // kind.itemsize
    return np.frombuffer(b"".join(column.to_pylist()), kind).astype(np.int64), lengths


@dataclass
class Tokens:
    """The words of some texts, and the end of each text."""

    keys: np.ndarray  # distinct hashes in order, the end first
    key: np.ndarray  # of each token
    row: np.ndarray


def read_tokens(ids: np.ndarray, lengths: np.ndarray, begins: np.ndarray) -> Tokens:
    """``begins`` tells for each subword whether a word starts with it; the last one is the end."""
    start = np.flatnonzero(begins[ids])
    hashes = np.maximum(hash_ranges(ids.astype("<u4").view(np.uint8), start * 4, np.append(start[1:], len(ids)) * 4) >> np.uint64(1), np.uint64(1))
    hashes[ids[start] == len(begins) - 1] = END
    return Tokens(*np.unique(hashes, return_inverse=True), np.repeat(np.arange(len(lengths)), lengths)[start])


def word_beginnings(ranks: bytes) -> np.ndarray:
    """Words are encoded with the space before them, and hold no other."""
    encoding = _encoding(ranks)
    begins = np.zeros(encoding.n_vocab + 1, bool)
    begins[[encoding.encode_single_token(x) for x in encoding.token_byte_values() if x.startswith(b" ")] + [encoding.n_vocab]] = True
    return begins


def windows(lengths: np.ndarray, stride: int = STRIDE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows over texts laid end to end: token positions, which of them exist, and which
    this window scores."""
    count = 1 + np.maximum(0, -(-(lengths - WINDOW) // stride))
    text = np.repeat(np.arange(len(lengths)), count)
    number = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    within = number[:, None] * stride + np.arange(WINDOW)
    exists = within < lengths[text][:, None]
    new = exists & ((number == 0)[:, None] | (np.arange(WINDOW) >= WINDOW - stride))
    return np.where(exists, within + (np.cumsum(lengths) - lengths)[text][:, None], 0), exists, new


@dataclass
class Model:
    group: np.ndarray  # of each subword
    share: np.ndarray  # natural logarithm of its share within the group
    layers: dict[str, np.ndarray]

    def projections(self) -> np.ndarray:
        """Queries, keys and values of a token in one product, and a last column for ones."""
        p = self.layers
        return np.concatenate([p["query"] * SCALE, p["key"], p["value"], np.zeros((WIDTH, 1), np.float32)], axis=1)

    def attend(self, inputs: np.ndarray, projections: np.ndarray):
        x = np.take(self.layers["token"], inputs, axis=0)
        x += self.layers["place"]
        # One product over all windows is several times as fast as one for each.
        projected = (x.reshape(-1, WIDTH) @ projections).reshape(*inputs.shape, -1)
        projected[..., -1] = 1
        q, k, v = projected[..., :WIDTH], projected[..., WIDTH:2 * WIDTH], projected[..., 2 * WIDTH:]
        scores = q @ np.ascontiguousarray(k.transpose(0, 2, 1))
        np.exp(np.clip(scores, -LARGEST, LARGEST, out=scores), out=scores)
        scores *= _CAUSAL
        mixed = scores @ v  # the ones beside the values add up the scores
        total = mixed[..., -1:]
        return x, q, k, v, scores, total, x + mixed[..., :-1] / total

    def odds(self, h: np.ndarray) -> np.ndarray:
        """Of each group, for rows of ``h``."""
        odds = h @ self.layers["out"]
        odds += self.layers["bias"]
        return np.exp(np.clip(odds, -LARGEST, LARGEST, out=odds), out=odds)

    def log_probabilities(self, ids: np.ndarray, lengths: np.ndarray, share: np.ndarray | None = None) -> np.ndarray:
        """Natural logarithm of each token's probability. ``share`` is that of each token's
        share within its group, by default the one it has whatever stands before it."""
        out = np.zeros(len(ids))
        before = _before(ids, lengths)
        at, _, new = windows(lengths)
        ones, projections = np.ones(CLASSES, np.float32), self.projections()
        for i in range(0, len(at), BATCH):
            part, scored = at[i:i + BATCH], new[i:i + BATCH]
            odds = self.odds(self.attend(before[part], projections)[-1][scored])
            part = part[scored]
            out[part] = np.log(odds[np.arange(len(part)), self.group[ids[part]]] / (odds @ ones))
        return out + (self.share[ids] if share is None else share)


_CAUSAL = np.tri(WINDOW, dtype=np.float32)


def _before(ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The token before each one; texts start after an end token, which closes each text."""
    return np.concatenate([ids[-1:], ids[:-1]])


def different_pairs(before: np.ndarray, ids: np.ndarray, vocabulary: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different pairs of a token before and the next one, in order, and which of them
    stands at each place. Ids of up to two bytes are sorted by counting, which takes
    half the time of comparing pairs."""
    before, ids = (x.astype(np.min_scalar_type(vocabulary)) for x in (before, ids))
    order = np.argsort(ids, kind="stable")
    order = order[np.argsort(before[order], kind="stable")]
    before, ids = before[order], ids[order]
    new = np.concatenate([[True], (before[1:] != before[:-1]) | (ids[1:] != ids[:-1])])[:len(order)]
    at = np.empty(len(order), np.int64)
    at[order] = np.cumsum(new) - 1
    return before[new].astype(np.int64), ids[new].astype(np.int64), at


class Pairs:
    """Each token with the one before it: the different pairs of a subword with the next,
    and with the next one's group, under sorted ``keys``."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, model: Model):
        self.model, n = model, len(model.group)
        before, self.own, self.at = different_pairs(_before(ids, lengths), ids, n)
        grouped = n * n + before * CLASSES + model.group[self.own]
        self.keys, where = np.unique(mix(np.concatenate([before * n + self.own, grouped]).astype(np.uint64)) | PAIRS, return_inverse=True)
        self.next, self.group = np.split(where, 2)

    def counts(self, counted: np.ndarray) -> np.ndarray:
        """How often each key occurs among the tokens ``counted``."""
        n = np.bincount(self.at, counted, minlength=len(self.own))
        return np.bincount(np.concatenate([self.next, self.group]), np.concatenate([n, n]), minlength=len(self.keys))

    def shares(self, counts: np.ndarray) -> np.ndarray:
        """Natural logarithm of each token's share of its group after the token before it."""
        share = (counts[self.next] + PRIOR * np.exp(self.model.share[self.own])) / (counts[self.group] + PRIOR)
        return np.log(share)[self.at]


def training_windows(ids: np.ndarray, lengths: np.ndarray, part: float = 1, seed: int = 0, stride: int = STRIDE) -> np.ndarray:
    """A random ``part`` of the windows over whole texts: the token before each one, then
    its own tokens, -1 after the end of a text."""
    at, exists, _ = windows(lengths, stride)
    if part < 1:
        drawn = np.random.default_rng(seed).random(len(at)) < part
        at, exists = at[drawn], exists[drawn]
    return np.concatenate([_before(ids, lengths)[at[:, :1]], np.where(exists, ids[at], -1)], axis=1).astype(np.int32)


def train(ids: np.ndarray, lengths: np.ndarray, vocabulary: int, steps: int = STEPS) -> Model:
    """Fits the model to tokens of whole texts."""
    return fit(np.bincount(ids, minlength=vocabulary), training_windows(ids, lengths), steps)


class Learner:
    """Changes a model's weights in place, by gradient steps on windows (Adam). Of the
    subwords' weights, a step changes those of its own subwords."""

    def __init__(self, model: Model, rate: float):
        self.model, self.rate, self.steps = model, rate, 0
        self.mean, self.square = ({name: np.zeros_like(x) for name, x in model.layers.items()} for _ in range(2))

    def step(self, drawn: np.ndarray) -> None:
        p = self.model.layers
        inputs, weight, projections = np.maximum(drawn[:, :-1], 0), np.float32(1 / (drawn[:, 1:] >= 0).sum()), self.model.projections()
        # The slopes of a step are added up over parts whose arrays fit a core's cache.
        parts = [self.slopes(inputs[i:i + BATCH], drawn[i:i + BATCH, 1:], weight, projections) for i in range(0, len(drawn), BATCH)]
        dx = np.concatenate([own.pop("token") for own in parts])
        slopes = {name: sum(own[name] for own in parts) for name in parts[0]}
        order = np.argsort(inputs.astype(np.min_scalar_type(len(p["token"]))), axis=None, kind="stable")
        seen, first = np.unique(inputs.ravel()[order], return_index=True)
        slopes["token"] = np.add.reduceat(np.take(dx, order, axis=0), first)
        self.steps += 1
        for name, slope in slopes.items():
            at = seen if name == "token" else slice(None)
            mean = self.mean[name][at] = 0.9 * self.mean[name][at] + 0.1 * slope
            square = self.square[name][at] = 0.99 * self.square[name][at] + 0.01 * slope ** 2
            p[name][at] -= (self.rate * (mean / (1 - 0.9 ** self.steps)) / (np.sqrt(square / (1 - 0.99 ** self.steps)) + 1e-8)).astype(np.float32)

    def slopes(self, inputs: np.ndarray, following: np.ndarray, weight: np.float32, projections: np.ndarray) -> dict[str, np.ndarray]:
        """Of the loss by each weight; those of the subwords still one row for each token.

        Odds and attention scores stay as they are, without being divided by their sums: the
        narrower arrays that they are multiplied with are divided instead."""
        p, flat = self.model.layers, lambda a: a.reshape(-1, a.shape[-1])
        x, q, k, v, scores, total, h = self.model.attend(inputs, projections)
        error = self.model.odds(flat(h))
        sums = error @ np.ones(CLASSES, np.float32)
        error[np.arange(len(error)), self.model.group[following].ravel()] -= sums
        share = ((following >= 0).ravel() * weight / sums)[:, None]
        dh = (error @ np.ascontiguousarray(p["out"].T) * share).reshape(h.shape)
        # Values are followed by ones, so this column takes off what the sum of scores adds.
        mixed = np.concatenate([dh, -(dh * (h - x)).sum(axis=2, keepdims=True)], axis=2) / total
        da = mixed @ np.ascontiguousarray(v.transpose(0, 2, 1))
        da *= scores
        dq, dk, dv = da @ k, da.transpose(0, 2, 1) @ q, scores.transpose(0, 2, 1) @ mixed[..., :-1]
        projected = flat(np.concatenate([dq, dk, dv], axis=2))
        query, key, value = np.split(flat(x).T @ projected, 3, axis=1)
        dx = flat(dh) + projected @ np.ascontiguousarray(projections[:, :-1].T)
        return {"token": dx, "place": dx.reshape(h.shape).sum(axis=0), "query": query * SCALE, "key": key, "value": value,
                "out": (flat(h) * share).T @ error, "bias": share[:, 0] @ error}


def fit(counts: np.ndarray, drawn: np.ndarray, steps: int = STEPS) -> Model:
    """Groups subwords by their counts and fits the model by gradient steps on random ones
    of the windows ``drawn``."""
    vocabulary, counts = len(counts), counts + SMOOTHING
    order = np.argsort(-counts, kind="stable")
    group = np.empty(vocabulary, np.int64)
    group[order] = np.minimum(np.cumsum(counts[order]) / counts.sum() * CLASSES, CLASSES - 1).astype(np.int64)
    share = np.log(counts / np.bincount(group, counts, minlength=CLASSES)[group])
    random = np.random.default_rng(0)
    draw = lambda *shape: (random.standard_normal(shape) * WIDTH ** -0.5).astype(np.float32)
    p = {"token": draw(vocabulary, WIDTH), "place": draw(WINDOW, WIDTH) * np.float32(0.1), "query": draw(WIDTH, WIDTH), "key": draw(WIDTH, WIDTH),
         "value": draw(WIDTH, WIDTH), "out": draw(WIDTH, CLASSES), "bias": np.log(np.bincount(group, counts, minlength=CLASSES) / counts.sum() + 1e-9).astype(np.float32)}
    p["token"][np.setdiff1d(np.arange(vocabulary), drawn)] = 0  # subwords in no window say nothing about the next
    learner = Learner(Model(group, share, p), FIRST_RATE)
    for _ in range(steps):
        learner.step(drawn[random.integers(0, len(drawn), STEP_WINDOWS)])
    return learner.model


def _rows(layers: dict[str, np.ndarray]) -> np.ndarray:
    """All weights as rows of ``WIDTH``, those of the subwords first."""
    return np.concatenate([layers[name] for name in ("token", "place", "query", "key", "value")] + [layers["out"].T, layers["bias"].reshape(-1, WIDTH)])


def _layers(rows: np.ndarray, vocabulary: int) -> dict[str, np.ndarray]:
    token, place, query, key, value, out, bias = np.split(rows, vocabulary + np.cumsum([0, WINDOW, WIDTH, WIDTH, WIDTH, CLASSES]))
    return {"token": token, "place": place, "query": query, "key": key, "value": value, "out": np.ascontiguousarray(out.T), "bias": bias.ravel()}


def learn_everywhere(start: Model, texts: DataFrame) -> Model:
    """Goes on from ``start`` with every token of the ``encoded`` texts. Each task learns from
    its own texts; then the tasks' weights are averaged, each by how many tokens it was
    learnt from."""
    shared, vocabulary = texts.sparkSession.sparkContext.broadcast(start), len(start.group)
    names = [f"w{i}" for i in range(WIDTH)]

    def run(batches):
        own = shared.value
        learner = Learner(Model(own.group, own.share, {name: x.copy() for name, x in own.layers.items()}), LATER_RATE)
        random, seen = np.random.default_rng(0), np.zeros(vocabulary, np.int64)
        for batch in batches:
            for part in slices(batch, "ids"):
                ids, lengths = unpacked(part["ids"], vocabulary - 1)
                drawn = training_windows(ids, lengths, stride=WINDOW)
                random.shuffle(drawn)
                for i in range(0, len(drawn), LATER_WINDOWS):
                    learner.step(drawn[i:i + LATER_WINDOWS])
                seen += np.bincount(_before(ids, lengths), minlength=vocabulary)
        rows = _rows(learner.model.layers)
        weight = np.concatenate([seen, np.full(len(rows) - vocabulary, seen.sum())])
        at = np.flatnonzero(weight)
        yield pa.record_batch({"row": pa.array(at.astype(np.int32)), "weight": pa.array(weight[at])} | dict(zip(names, map(pa.array, rows[at].T.copy()))))

    learnt = texts.select("ids").mapInArrow(run, "row int, weight bigint, " + ", ".join(f"{name} float" for name in names))
    mean = lambda name: (F.sum(F.col(name).cast("double") * F.col("weight")) / F.sum("weight")).cast("float").alias(name)
    found = learnt.groupBy("row").agg(*map(mean, names)).toArrow()
    rows = _rows(start.layers)
    rows[found["row"].to_numpy()] = np.stack([found[name].to_numpy() for name in names], axis=1)
    return Model(start.group, start.share, _layers(rows, vocabulary))


def fit_language_model(docs: DataFrame, ranks: bytes, folds: int = FOLDS) -> Model:
    """Trains on all documents outside the held-out fold."""
    return fit_encoded(encoded(docs, ranks, folds), _encoding(ranks).n_vocab)


def fit_encoded(texts: DataFrame, end: int) -> Model:
    """Subwords are counted in all training texts; the weights start from some windows and
    then learn from every token."""
    learnt = texts.filter("not held_out")
    size = learnt.agg(F.sum(F.octet_length("ids"))).first()[0] or 0
    part = FIRST_WINDOWS * STRIDE * np.min_scalar_type(end).itemsize / max(size, 1)

    def read(batches):
        counts = np.zeros(end + 1, np.int64)
        for batch in batches:
            for some in slices(batch, "ids"):
                ids, lengths = unpacked(some["ids"], end)
                counts += np.bincount(ids, minlength=end + 1)
                drawn = training_windows(ids, lengths, part, (some["doc_id"][0].as_py() or 0) % 2 ** 32)
                yield pa.record_batch({"id": pa.nulls(1, pa.int32()), "count": pa.nulls(1, pa.int64()), "first": pa.array([drawn.tobytes()], pa.binary())})
        seen = np.flatnonzero(counts)
        yield pa.record_batch({"id": pa.array(seen.astype(np.int32)), "count": pa.array(counts[seen]), "first": pa.nulls(len(seen), pa.binary())})

    found = materialize(learnt.mapInArrow(read, "id int, count bigint, first binary"))
    total = found.filter("id is not null").groupBy("id").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros(end + 1, np.int64)
    counts[total["id"].to_numpy()] = total["count"].to_numpy()
    first = found.filter("id is null").select("first").orderBy(F.xxhash64("first")).toArrow()["first"]
    drawn = np.frombuffer(b"".join(x.as_py() for x in first), np.int32).reshape(-1, WINDOW + 1)
    if not len(drawn):
        drawn = training_windows(np.array([end]), np.array([1]))
    return learn_everywhere(fit(counts, drawn), learnt)


def score_documents(docs: DataFrame, ranks: bytes, folds: int = FOLDS) -> DataFrame:
    """One row per document: its tokens (words and the end of the text), those known from
    training documents, its unigram score and its score by the attention model, both the
    sum of log10 probabilities. A null text is read as empty: it has its end only.

    ``ranks`` is a vocabulary file of byte-pair ranks. Texts are read in lower case
    (A-Z), white space between words as a single space."""
    texts, end = encoded(docs, ranks, folds), _encoding(ranks).n_vocab
    context = docs.sparkSession.sparkContext
    model, begins = context.broadcast(fit_encoded(texts, end)), context.broadcast(word_beginnings(ranks))
    blocked, n = in_blocks(texts, "doc_id", "ids")

    def counted(block):
        ids, lengths = unpacked(block["ids"], end)
        tokens, pairs = read_tokens(ids, lengths, begins.value), Pairs(ids, lengths, model.value)
        learnt = ~np.asarray(block["held_out"].to_numpy(), bool)
        counts = [np.bincount(tokens.key, learnt[tokens.row], minlength=len(tokens.keys)), pairs.counts(np.repeat(learnt, lengths))]
        return np.concatenate([tokens.keys, pairs.keys]), np.concatenate(counts).astype(np.uint64)

    counts = materialize(summarise(blocked, n, counted))
    train_tokens, vocabulary = totals(counts, below=int(PAIRS))

    def scored(block, known):
        ids, lengths = unpacked(block["ids"], end)
        tokens, rows = read_tokens(ids, lengths, begins.value), block.num_rows
        key, row = tokens.key, tokens.row
        known, followed = np.split(known, [len(tokens.keys)])
        value = np.log10((known + SMOOTHING) / (train_tokens + SMOOTHING * (vocabulary + 1)))
        shares = Pairs(ids, lengths, model.value).shares(followed)
        score = np.bincount(np.repeat(np.arange(rows), lengths), model.value.log_probabilities(ids, lengths, shares), minlength=rows)
        whole = lambda x: pa.array(x.astype(np.int64))
        return pa.table({"doc_id": block["doc_id"], "held_out": block["held_out"], "n_tokens": whole(np.bincount(row, minlength=rows)),
                         "n_known": whole(np.bincount(row, known[key] > 0, minlength=rows)), "train_tokens": whole(np.full(rows, train_tokens)),
                         "base_score": np.bincount(row, value[key], minlength=rows), "score": score / np.log(10)})

    return finish(blocked, merge(counts, summed), SCHEMA, scored)


def document_likelihoods(spark: SparkSession, source_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Scores all ``documents``. ``vocabulary`` is a rank file; by default
    ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = file.read()
    return score_documents(spark.read.parquet(f"{source_dir}/documents.parquet"), ranks)
