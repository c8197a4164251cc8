"""Language identification with character n-gram models.

Each language has an interpolated Kneser-Ney model whose n-grams are kept in sorted arrays, packed into 64 bits. A
text gets the language under which it costs the fewest nats per character. A text that costs much more than the
language's own training text is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from touchline.llm import tables
from touchline.llm.words import SMALL_PIECE_BYTES, pieces

#: Characters of an n-gram, at 16 bits each; characters beyond the basic plane share the codes of others.
ORDER = 4
SPACE = 32
UNKNOWN = "und"
#: A text is rejected when its cost per character exceeds the training text's by this share of it and this many
#: standard errors. Neighbouring characters depend on each other, so only one in ORDER counts for the error.
SLACK, ERRORS = 0.5, 5.0

LETTER = np.array([chr(i).isalpha() for i in range(1 << 16)])


def grams_of(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram that ends at each character, and where each text begins among them.

    Letters are in lower case, and every run of other characters is one space. Texts without letters have no n-grams.
    """
    lowered = [(t or "").lower() for t in texts]
    codes = np.frombuffer("".join(lowered).encode("utf-32-le", "replace"), np.uint32)
    first = np.concatenate([[0], np.cumsum([len(t) for t in lowered])])
    letter = LETTER[codes & 0xFFFF]
    beyond = np.flatnonzero(codes > 0xFFFF)
    letter[beyond] = [chr(c).isalpha() for c in codes[beyond].tolist()]
    kept = letter.copy()
    kept[1:] |= letter[:-1]
    opening = first[:-1][np.diff(first) > 0]
    kept[opening] = letter[opening]
    before = np.concatenate([[0], np.cumsum(kept)])
    letters = np.concatenate([[0], np.cumsum(letter)])
    chars = np.where(letter, codes & 0xFFFF, SPACE)[kept].astype(np.uint64)
    begins = before[first]
    place = np.arange(len(chars)) - np.repeat(begins[:-1], np.diff(begins))
    grams = chars.copy()
    for back in range(1, ORDER):
        earlier = np.full(len(chars), SPACE, np.uint64)
        earlier[back:] = chars[:-back]
        grams |= np.where(place >= back, earlier, SPACE) << np.uint64(16 * back)
    empty = np.diff(letters[first]) == 0
    if empty.any():
        grams = grams[~np.repeat(empty, np.diff(begins))]
        begins = np.concatenate([[0], np.cumsum(np.where(empty, 0, np.diff(begins)))])
    return grams, begins


def found_in(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the keys stand in a sorted table, and whether they do."""
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return at, table[at] == keys


@dataclass
class CharacterModel:
    """For each order the sorted n-grams with their probabilities and the sorted histories with their back-off weights."""

    grams: list[np.ndarray]
    chances: list[np.ndarray]
    histories: list[np.ndarray]
    weights: list[np.ndarray]
    cost: float = 0.0
    spread: float = 0.0

    @classmethod
    def fit(cls, grams: np.ndarray, counts: np.ndarray) -> CharacterModel:
        """Learns from counts of full n-grams; lower orders count the distinct characters that precede an n-gram."""
        order = np.argsort(grams)
        levels = [(grams[order], counts[order].astype(float))]
        for size in range(ORDER - 1, 0, -1):
            levels.append(np.unique(levels[-1][0] & np.uint64((1 << 16 * size) - 1), return_counts=True))
        model = cls([], [], [], [])
        for keys, n in reversed(levels):
            once, twice = (n == 1).sum(), (n == 2).sum()
            discount = once / (once + 2 * twice) if once and twice else 0.5
            histories, which = np.unique(keys >> np.uint64(16), return_inverse=True)
            total = np.bincount(which, n)
            weights = discount * np.bincount(which) / total
            lower = model.chance(keys) if model.grams else np.full(len(keys), 2.0**-16)
            model.grams.append(keys)
            model.chances.append((n - discount) / total[which] + weights[which] * lower)
            model.histories.append(histories)
            model.weights.append(weights)
        costs = -np.log(model.chances[-1])
        model.cost = float(np.average(costs, weights=levels[0][1]))
        model.spread = float(np.average((costs - model.cost) ** 2, weights=levels[0][1]) ** 0.5)
        return model

    def chance(self, grams: np.ndarray) -> np.ndarray:
        """The probability of the last character of each n-gram after the others, by the highest order fitted so far."""
        chance = np.full(len(grams), 2.0**-16)
        for size, (keys, own, histories, weights) in enumerate(
                zip(self.grams, self.chances, self.histories, self.weights), 1):
            short = grams & np.uint64((1 << 16 * size) - 1)
            at, known = found_in(histories, short >> np.uint64(16))
            chance = np.where(known, weights[at] * chance, chance)
            at, known = found_in(keys, short)
            chance = np.where(known, own[at], chance)
        return chance


class LanguageModels:
    """The models of all languages, with the costs of every n-gram that any of them has seen."""

    def __init__(self, models: dict[str, CharacterModel]):
        self.names, self.models = sorted(models), [models[name] for name in sorted(models)]
        self.seen = np.unique(np.concatenate([m.grams[-1] for m in self.models] or [np.zeros(0, np.uint64)]))
        self.costs = [-np.log(m.chance(self.seen)) for m in self.models]

    def classify(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """The language of each text, its probability over a stretch of ten characters, and whether it is accepted."""
        grams, begins = grams_of(texts)
        sizes = np.diff(begins)
        filled = np.flatnonzero(sizes)
        names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        accepted = np.zeros(len(texts), bool)
        if not self.models or not len(filled):
            return names, scores, accepted
        at, known = found_in(self.seen, grams)
        new, which = np.unique(grams[~known], return_inverse=True)
        mean = np.empty((len(self.models), len(filled)))
        for row, model, costs in zip(mean, self.models, self.costs):
            each = costs[at]
            each[~known] = -np.log(model.chance(new))[which]
            row[:] = np.add.reduceat(each, begins[filled]) / sizes[filled]
        best = mean.argmin(axis=0)
        low = mean.min(axis=0)
        scores[filled] = 1 / np.exp(-10 * (mean - low)).sum(axis=0)
        cost = np.array([m.cost for m in self.models])[best]
        error = np.array([m.spread for m in self.models])[best] / np.sqrt(np.maximum(1, sizes[filled] / ORDER))
        accepted[filled] = low <= cost * (1 + SLACK) + ERRORS * error
        for i, k in zip(filled.tolist(), best.tolist()):
            names[i] = self.names[k]
        return names, scores, accepted


def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches, "text", SMALL_PIECE_BYTES):
        grams, begins = grams_of(piece["text"].to_pylist())
        langs = piece["lang"].dictionary_encode()
        owner = np.repeat(np.asarray(langs.indices), np.diff(begins))
        for k, lang in enumerate(langs.dictionary.to_pylist()):
            found, n = np.unique(grams[owner == k], return_counts=True)
            yield pa.record_batch([pa.array([lang] * len(found), pa.string()), pa.array(found.view(np.int64)), pa.array(n)],
                                  ["lang", "gram", "n"])


def learn_languages(labelled: DataFrame) -> LanguageModels:
    """Fits a model for each non-null `lang` from all n-grams of all rows' whole texts."""
    counts = labelled.filter("lang IS NOT NULL").select("lang", "text").mapInArrow(
        count_grams, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    found = counts.toArrow()
    langs = found["lang"].combine_chunks().dictionary_encode()
    owner, grams, n = np.asarray(langs.indices), found["gram"].to_numpy().view(np.uint64), found["n"].to_numpy()
    return LanguageModels({lang: CharacterModel.fit(grams[owner == k], n[owner == k])
                           for k, lang in enumerate(langs.dictionary.to_pylist())})


def identified(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """The documents with all their columns, in a struct `row`, and lang_pred, score and accepted.

    A text that is null or has no letter gets the language `und`, the score 0 and is not accepted.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "_text", SMALL_PIECE_BYTES):
            names, scores, accepted = shared.value.classify(piece["_text"].to_pylist())
            yield pa.record_batch([piece["row"], pa.array(names, pa.string()), pa.array(scores), pa.array(accepted)],
                                  ["row", "lang_pred", "score", "accepted"])

    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), F.col("text").alias("_text"))
    schema = StructType([rows.schema["row"]]).add("lang_pred", "string").add("score", "double").add("accepted", "boolean")
    return rows.mapInArrow(identify, schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """The quarter of the documents that is never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def run_languages(spark: SparkSession, root: str) -> DataFrame:
    """Learns from three quarters of the documents of `root` and predicts the language of all."""
    docs = tables.read(spark, root, "documents").select("doc_id", "lang", "text")
    models = learn_languages(docs.filter(~held_out()))
    return identified(docs.select("doc_id", "text"), models).select(
        F.col("row.doc_id").alias("doc_id"), held_out("row.doc_id").alias("held_out"), "lang_pred", "score", "accepted")
