"""Language identification by character models with interpolated Kneser-Ney smoothing.

For each language, every character's probability is learned given the three before it,
interpolated with shorter contexts by Kneser-Ney discounts. A text gets the language whose model
gives it the lowest cross-entropy per character; the score is that language's probability
against the others. A text that fits even its best language worse than nearly all texts of a
calibration set did is marked as not accepted. A fifth of the texts drawn in each language is kept
from its model for that; a language with a single labelled text learns from it and accepts all.

The models are learned from at most ``max_docs`` labelled documents per language, drawn by hash,
which bounds what is gathered and sent to the workers; whole texts are used, both to learn and to
predict. N-grams are stored as sorted arrays of packed characters, one column of probabilities per
language. Null texts and texts without a letter are ``und`` with score 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitlake.llm.batches import for_texts

UNKNOWN = "und"
MAX_DOCS = 2000  # labelled documents per language to learn from, and a quarter more to calibrate
HELD = 0.2  # share of the drawn documents that only calibrate
DISCOUNT = 0.75
ORDER = 4
SCALE = 40.0  # characters' worth of evidence behind a score, however long the text
CHUNK = 1 << 20


def _pieces(texts: list[str]) -> Iterator[tuple[np.ndarray, list[str]]]:
    """Lower-cased texts and their places in ``texts``, some CHUNK characters at a time. Each is led
    by three spaces, so that every character has a context; a longer text comes in several pieces
    that repeat the last three characters."""
    held: list[tuple[int, str]] = []
    size = 0
    for i, text in enumerate(texts):
        text = " " * (ORDER - 1) + text.lower()
        for at in range(0, len(text) - ORDER + 1, CHUNK):
            held.append((i, text[at:at + CHUNK + ORDER - 1]))
            size += len(held[-1][1])
            if size >= CHUNK:
                yield np.array([i for i, _ in held]), [t for _, t in held]
                held, size = [], 0
    if held:
        yield np.array([i for i, _ in held]), [t for _, t in held]


def _grams(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All character 4-grams, four 16-bit characters in each number, and how many each piece has."""
    lengths = np.array([len(p) for p in pieces])
    c = np.frombuffer("".join(pieces).encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64)
    c &= np.uint64(0xFFFF)
    n = len(c) - ORDER + 1
    out = np.zeros(n, dtype=np.uint64)
    for i in range(ORDER):
        out |= c[i:i + n] << np.uint64(16 * (ORDER - 1 - i))
    whole = np.ones(len(c), dtype=bool)
    for i in range(1, ORDER):
        whole[np.cumsum(lengths) - i] = False  # runs into the next piece
    return out[whole[:n]], lengths - ORDER + 1


@dataclass
class Table:
    """N-grams of one length: probability of the last character after the others, by language,
    and for n-grams as contexts the weight left for shorter contexts."""
    keys: np.ndarray
    log_p: np.ndarray
    contexts: np.ndarray
    log_left: np.ndarray


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), max(0, len(keys) - 1))
    return at, keys[at] == wanted if len(keys) else np.zeros(len(wanted), bool)


@dataclass
class Models:
    languages: list[str]
    tables: list[Table]  # longest n-grams first
    floor: float
    limits: dict[str, float]  # highest cross-entropy that is accepted

    def log_p(self, grams: np.ndarray, level: int = 0) -> np.ndarray:
        """Log probabilities [n-gram, language]."""
        if level == len(self.tables):
            return np.full((len(grams), len(self.languages)), self.floor, dtype=np.float32)
        table, n = self.tables[level], ORDER - level
        at, seen = _find(table.keys, grams)
        out = table.log_p[at] if len(table.keys) else np.zeros((len(grams), len(self.languages)), np.float32)
        rest = np.flatnonzero(~seen)
        if len(rest):
            shorter = self.log_p(grams[rest] & np.uint64((1 << 16 * (n - 1)) - 1), level + 1)
            where, known = _find(table.contexts, grams[rest] >> np.uint64(16))
            shorter[known] += table.log_left[where[known]]
            out[rest] = shorter
        return out

    def entropies(self, texts: list[str]) -> np.ndarray:
        """Cross-entropy per character [text, language], in nats."""
        total, n = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        for owner, pieces in _pieces(texts):
            grams, lengths = _grams(pieces)
            p = self.log_p(grams)
            first = np.cumsum(lengths) - lengths
            np.add.at(total, owner, np.add.reduceat(p, first, axis=0, dtype=np.float64))
            np.add.at(n, owner, lengths)
        return -total / np.maximum(n, 1)[:, None]


def _tables(counts: list[tuple[np.ndarray, np.ndarray]]) -> list[Table]:
    """Kneser-Ney tables from each language's 4-grams and their counts, shortest tables built
    first. Below the full length an n-gram counts once for each character seen before it."""
    levels = [counts]
    for n in range(ORDER - 1, 0, -1):
        levels.append([np.unique(g & np.uint64((1 << 16 * n) - 1), return_counts=True) for g, _ in levels[-1]])
    made: list[Table] = []
    for level in range(ORDER - 1, -1, -1):
        n, by_lang = ORDER - level, levels[level]
        keys = np.unique(np.concatenate([g for g, _ in by_lang]))
        contexts = np.unique(keys >> np.uint64(16))
        lower = Models([""] * len(by_lang), made, float(-np.log(1 << 16)), {})
        short = keys & np.uint64((1 << 16 * (n - 1)) - 1)
        if made:
            # ``made`` is ordered from the longest n-grams down, as Models expects from its level.
            base = np.exp(_lower_log_p(lower, short, n - 1))
        else:
            base = np.full((len(keys), len(by_lang)), 1 / (1 << 16))
        p, left = np.zeros((len(keys), len(by_lang))), np.ones((len(contexts), len(by_lang)))
        place = np.searchsorted(contexts, keys >> np.uint64(16))
        for j, (grams, count) in enumerate(by_lang):
            at, of = np.searchsorted(keys, grams), np.searchsorted(contexts, grams >> np.uint64(16))
            total = np.bincount(of, count, len(contexts))
            kinds = np.bincount(of, minlength=len(contexts))
            seen = total > 0
            left[seen, j] = DISCOUNT * kinds[seen] / total[seen]
            p[at, j] = (count - DISCOUNT) / total[of]
        p += left[place] * base
        made.insert(0, Table(keys, np.log(p).astype(np.float32), contexts, np.log(left).astype(np.float32)))
    return made


def _lower_log_p(models: Models, grams: np.ndarray, n: int) -> np.ndarray:
    shifted = Models(models.languages, [None] * (ORDER - n) + models.tables, models.floor, {})
    return shifted.log_p(grams, ORDER - n)


def learn(labelled: DataFrame, max_docs: int = MAX_DOCS) -> Models:
    """Models of all languages in ``labelled`` (text, lang; rows with a null are left out).

    N-grams are counted where the texts lie; only counts of at most ``max_docs`` documents per
    language come together."""
    rows = for_texts(labelled).select("text", "lang").dropna()
    rows = rows.withColumn("draw", F.pmod(F.xxhash64("text"), F.lit(1_000_003)) / 1_000_003)
    sizes = rows.groupBy("lang").agg(F.count("*").alias("n"), F.min("draw").alias("first")).collect()
    languages = sorted(r["lang"] for r in sizes)
    if not languages:
        return Models([], [], 0.0, {})
    # Texts up to this draw are learned from, at least the first one, and those somewhat beyond calibrate.
    upto = F.create_map(*[F.lit(x) for r in sizes
                          for x in (r["lang"], max(r["first"], min(1 - HELD, max_docs / r["n"])))])
    drawn = (rows.withColumn("learned", F.col("draw") <= upto[F.col("lang")])
             .where(F.col("learned") | (F.col("draw") * (1 - HELD) <= upto[F.col("lang")])))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            df = batch.to_pandas()
            for lang, texts in df.groupby("lang")["text"]:
                for _, pieces in _pieces(list(texts)):
                    grams, n = np.unique(_grams(pieces)[0], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams)), pa.array(grams.view(np.int64)),
                                                      pa.array(n)], ["lang", "gram", "n"])

    counted = (drawn.where("learned").select("text", "lang").mapInArrow(count, "lang string, gram bigint, n bigint")
               .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow().to_pandas())
    counts = []
    for lang in languages:
        one = counted[counted["lang"] == lang]
        order = np.argsort(grams := one["gram"].to_numpy().view(np.uint64))
        counts.append((grams[order], one["n"].to_numpy()[order]))
    models = Models(languages, _tables(counts), float(-np.log(1 << 16)), {})
    held = predict(drawn.where("not learned").select("text"), F.col("text"), models)
    fit = held.where(F.col("p.lang") != UNKNOWN).groupBy("p.lang").agg(
        F.percentile_approx("p.entropy", 0.995).alias("limit"))
    models.limits = {r["lang"]: r["limit"] for r in fit.collect()}
    return models


def predict(docs: DataFrame, text: Column, models: Models) -> DataFrame:
    """``docs`` with ``p``: lang, score, entropy (nats per character) and accepted."""
    shared = docs.sparkSession.sparkContext.broadcast(models)

    @F.pandas_udf("lang string, score double, entropy double, accepted boolean")
    def judge(texts: pd.Series) -> pd.DataFrame:
        m = shared.value
        lang = np.full(len(texts), UNKNOWN, dtype=object)
        score, entropy = np.zeros(len(texts)), np.full(len(texts), np.nan)
        able = np.flatnonzero([bool(m.languages) and t is not None and any(map(str.isalpha, t)) for t in texts])
        if len(able):
            h = m.entropies([texts.iloc[i] for i in able])
            best = h.argmin(axis=1)
            low = h[np.arange(len(able)), best]
            score[able] = 1 / np.exp(-SCALE * (h - low[:, None])).sum(axis=1)
            lang[able], entropy[able] = np.array(m.languages, dtype=object)[best], low
        accepted = [e <= m.limits.get(k, np.inf) for k, e in zip(lang, entropy)]
        return pd.DataFrame({"lang": lang, "score": score, "entropy": entropy, "accepted": accepted})

    return docs.withColumn("p", judge(text))


def held_out(doc_id: Column) -> Column:
    """A quarter of the documents, by id, that models never learn from."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string")), F.lit(4)) == 2, F.lit(False))


def identify(docs: DataFrame) -> DataFrame:
    """Learns from the documents that aren't held out and predicts all:
    ``doc_id, held_out, lang_pred, score, accepted``."""
    models = learn(docs.where(~held_out(F.col("doc_id"))).select("text", "lang"))
    return predict(docs.select("doc_id", "text"), F.col("text"), models).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("p.lang").alias("lang_pred"), "p.score",
        "p.accepted")
