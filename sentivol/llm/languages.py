"""Language of every word of a text, code-switched or not, by a linear-chain conditional random field.

Each word speaks for languages by its first and last bytes, by the three-byte
sequences in it and by a lexicon of words typical of one language.  Learned transitions say how
likely the next word stays in the language.  Forward-backward gives every word's
probabilities from the whole text around it; a text's language is the one that most of it is in.

The weights are fitted on stretches of labelled documents, strung together so that
languages switch.  Shards of these are fitted in parallel from common weights, whose mean starts the next round.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentivol import runtime
from sentivol.llm.tables import saved
from sentivol.llm.words import batch_word_spans, byte_table, mix, span_hashes, word_spans
from sentivol.sources.tables import table_path

#: Documents of a language that teach: all, or a pseudorandom sample of about so many.
TEACHING_DOCUMENTS = 1_000
#: Stretches taken from each, spread over the whole text, their words, and how many make one chain.
STRETCHES, STRETCH_WORDS, CHAIN_STRETCHES = 4, 24, 4
#: A word is in the lexicon of a language if so many documents hold it, and this share of them is in the language.
LEXICON_DOCUMENTS, LEXICON_SHARE = 3, 0.8
#: Weights for hashed features, shards fitted in parallel, rounds, and least updates of the weights in a round.
BUCKETS, SHARDS, ROUNDS, LEAST_UPDATES = 1 << 16, 6, 4, 40
#: Parts in which the shards' weights are averaged.
PARTS = 16
#: Words of one update, size of its first steps, and pull of unused weights towards 0.
UPDATE_WORDS, STEP, DECAY = 4_000, 0.2, 1e-4
#: The language of texts without letters.
UNDETERMINED = "und"

_AFFIX_BYTES = (1, 2, 3, 4)
_LETTERS = byte_table(b for b in range(256) if b > 127 or chr(b).isalpha())
_LETTER_RUNS = r"[a-z\x{80}-\x{10FFFF}]+"


def _scaled(numbers: np.ndarray, axes: int | tuple[int, ...]) -> np.ndarray:
    return numbers / numbers.sum(axis=axes, keepdims=True)


@dataclass
class ChainMessages:
    """What the words before and after each word say about its label, by forward-backward.

    ``emissions`` (words by labels) and ``transitions`` are factors over 0;
    ``starts`` marks words that begin a chain, where the factors ``first`` apply.
    """

    before: np.ndarray       # labels of the word before
    ahead: np.ndarray        # labels of the word, given all up to it
    behind: np.ndarray       # how well each label goes with all after it
    emissions: np.ndarray

    @classmethod
    def of(cls, emissions: np.ndarray, starts: np.ndarray, first: np.ndarray, transitions: np.ndarray) -> ChainMessages:
        """Pass the messages in blocks of words that are worked through side by side.

        What a block does to each label that may come in is worked out first; so the messages between
        blocks are exact, and one long text needs no longer than many short ones.
        """
        n, labels = emissions.shape
        width = int(np.ceil(np.sqrt(n)))
        blocks = -(-n // width)
        padded, begins = np.ones((blocks * width, labels)), np.ones(blocks * width, bool)
        padded[:n], begins[:n] = emissions / emissions.max(axis=1, keepdims=True), starts
        padded, begins = padded.reshape(blocks, width, labels), begins.reshape(blocks, width)

        def forward(messages: np.ndarray, t: int) -> np.ndarray:
            moved = np.where(begins[:, t, None, None], messages.sum(axis=2, keepdims=True) * first, messages @ transitions)
            return moved * padded[:, t, None]

        through = np.broadcast_to(np.eye(labels), (blocks, labels, labels))
        for t in range(width):
            through = _scaled(forward(through, t), (1, 2))
        left, right = np.full((blocks, labels), 1 / labels), np.full((blocks, labels), 1 / labels)
        for k in range(1, blocks):
            left[k] = _scaled(left[k - 1] @ through[k - 1], 0)
            right[-k - 1] = _scaled(through[-k] @ right[-k], 0)
        before, ahead, behind = (np.empty_like(padded) for _ in range(3))
        for t in range(width):
            before[:, t] = left
            ahead[:, t] = left = _scaled(forward(left[:, None], t)[:, 0], 1)
        for t in range(width - 1, -1, -1):
            behind[:, t] = right
            right = right * padded[:, t]
            right = _scaled(np.where(begins[:, t, None], (right @ first)[:, None], right @ transitions.T), 1)
        return cls(*(x.reshape(-1, labels)[:n] for x in (before, ahead, behind, padded)))

    def probabilities(self) -> np.ndarray:
        """Probability of each label for each word."""
        return _scaled(self.ahead * self.behind, 1)

    def moves(self, starts: np.ndarray, transitions: np.ndarray) -> np.ndarray:
        """Expected number of each transition."""
        onward = (self.emissions * self.behind)[~starts]
        return _scaled(self.before[~starts][:, :, None] * transitions * onward[:, None], (1, 2)).sum(axis=0)


@dataclass
class Features:
    """Hashed features of words: some for every word, and one for each of its bytes."""

    fixed: np.ndarray
    grams: np.ndarray
    first: np.ndarray    # where each word's grams begin

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum of the weights of each word's features."""
        return weights[self.fixed].sum(axis=1) + np.add.reduceat(weights[self.grams], self.first)

    def gradient(self, of_words: np.ndarray, size: int) -> np.ndarray:
        """What a gradient by word amounts to for each feature."""
        many = np.diff(np.append(self.first, len(self.grams)))
        at = np.concatenate((self.fixed.ravel(), self.grams))
        return np.stack([np.bincount(at, np.concatenate((np.repeat(g, self.fixed.shape[1]), np.repeat(g, many))), size)
                         for g in of_words.T], axis=1)


@dataclass
class LanguageModel:
    languages: list[str]
    lexicon: np.ndarray           # sorted word hashes
    lexicon_language: np.ndarray
    weights: np.ndarray           # one row per feature, one column per language
    transitions: np.ndarray
    first: np.ndarray

    @classmethod
    def untrained(cls, languages: list[str], lexicon: np.ndarray, lexicon_language: np.ndarray) -> LanguageModel:
        n = len(languages)
        return cls(languages, lexicon, lexicon_language, np.zeros((BUCKETS + n + 1, n), np.float32),
                   np.zeros((n, n)), np.zeros(n))

    def with_numbers(self, numbers: np.ndarray) -> LanguageModel:
        """The same model with other weights, transitions and first factors, given in a row."""
        n = len(self.languages)
        weights, transitions, first = np.split(numbers, [self.weights.size, self.weights.size + n * n])
        return replace(self, weights=weights.reshape(-1, n), transitions=transitions.reshape(n, n), first=first)

    def features(self, text: bytes, starts: np.ndarray, ends: np.ndarray) -> Features:
        """Features of words of a lower-cased text."""
        words = span_hashes(text, starts, ends)
        known = np.full(len(words), len(self.languages))
        if len(self.lexicon):
            at = np.minimum(np.searchsorted(self.lexicon, words), len(self.lexicon) - 1)
            known = np.where(self.lexicon[at] == words, self.lexicon_language[at], known)
        fixed = [BUCKETS + known]
        for n in _AFFIX_BYTES:
            for side, hashes in enumerate((span_hashes(text, starts, np.minimum(ends, starts + n)),
                                           span_hashes(text, np.maximum(starts, ends - n), ends))):
                fixed.append(mix(hashes + np.uint64(2 * n + side)) % BUCKETS)
        many = ends - starts
        first = np.cumsum(many) - many
        at = np.arange(many.sum()) - np.repeat(first - starts, many)
        data, end = np.frombuffer(text + b"\0\0", np.uint8).astype(np.uint64), np.repeat(ends, many)
        grams = (data[at] << np.uint64(16)) + np.where(at + 1 < end, data[at + 1] << np.uint64(8), np.uint64(0)) + np.where(
            at + 2 < end, data[at + 2], np.uint64(0))
        return Features(np.stack(fixed, axis=1).astype(np.int64), (mix(grams) % np.uint64(BUCKETS)).astype(np.int64), first)

    def messages(self, scores: np.ndarray, starts: np.ndarray) -> ChainMessages:
        scores = scores.astype(np.float64) - scores.max(axis=1, keepdims=True)
        return ChainMessages.of(np.exp(np.maximum(scores, -30)), starts, np.exp(self.first), np.exp(self.transitions))

    def label_words(self, text: bytes, starts: np.ndarray, ends: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Probability of each language for each word; every row is a chain."""
        words, index, places = np.unique(span_hashes(text, starts, ends), return_index=True, return_inverse=True)
        scores = self.features(text, starts[index], ends[index]).sums(self.weights)[places.ravel()]
        return self.messages(scores, np.concatenate(([True], rows[1:] != rows[:-1]))).probabilities()


def _fit_shard(shared):
    """Improve the common weights on the stretches of one shard."""
    def fit(shard: pd.DataFrame) -> pd.DataFrame:
        model: LanguageModel = shared.value
        shard = shard.sort_values(["place", "words"])
        text = " ".join(shard["words"]).encode()
        starts, ends = word_spans(text, _LETTERS)
        many = shard["n_words"].to_numpy()
        label = np.repeat(shard["label"].to_numpy(), many)
        begins = np.zeros(len(label), bool)
        begins[(np.cumsum(many) - many)[::CHAIN_STRETCHES]] = True
        chains = np.append(np.flatnonzero(begins), len(label))
        cuts = np.append(chains[:-1][np.unique(chains[:-1] // UPDATE_WORDS, return_index=True)[1]], len(label))
        parts = [(slice(a, b), model.features(text, starts[a:b], ends[a:b])) for a, b in zip(cuts[:-1], cuts[1:])]
        values = [v.astype(np.float64) for v in (model.weights, model.transitions, model.first)]
        squares = [np.full(v.shape, 1e-2) for v in values]
        every = np.eye(len(model.languages))
        for _ in range(-(-LEAST_UPDATES // len(parts))):
            for part, features in parts:
                now = replace(model, weights=values[0], transitions=values[1], first=values[2])
                messages = now.messages(features.sums(values[0]), begins[part])
                likely, expected = messages.probabilities(), messages.moves(begins[part], np.exp(values[1]))
                true = every[label[part]]
                follows = ~begins[part][1:]
                moves = true[:-1][follows].T @ true[1:][follows]
                slopes = [features.gradient(true - likely, len(values[0])), moves - expected,
                          (true - likely)[begins[part]].sum(axis=0)]
                for value, square, slope in zip(values, squares, slopes):
                    slope = slope - DECAY * value
                    square += slope ** 2
                    value += STEP * slope / np.sqrt(square)
        parts = np.array_split(np.concatenate([v.ravel() for v in values]).astype(np.float32), PARTS)
        return pd.DataFrame({"part": range(PARTS), "shard": shard["shard"].iloc[0], "numbers": [p.tobytes() for p in parts]})
    return fit


def _mean(of_part: pd.DataFrame) -> pd.DataFrame:
    """Mean of one part of the shards' numbers."""
    numbers = np.stack([np.frombuffer(n, np.float32) for n in of_part.sort_values("shard")["numbers"]]).mean(axis=0)
    return pd.DataFrame({"part": of_part["part"].iloc[:1], "numbers": [numbers.astype(np.float32).tobytes()]})


def _teaching_stretches(labelled: DataFrame, languages: dict[str, int]) -> tuple[DataFrame, DataFrame]:
    """Words of the documents that teach, as whole lists and in stretches."""
    names = sorted(languages)
    share = F.create_map(*(F.lit(x) for name in names for x in (
        name, round(1_000_000 * min(1.0, TEACHING_DOCUMENTS / languages[name])))))
    label = F.create_map(*(F.lit(x) for at, name in enumerate(names) for x in (name, at)))
    words = F.regexp_extract_all(F.lower("text"), F.lit(_LETTER_RUNS), F.lit(0))
    texts = saved(labelled.filter(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")])
                  .select(label[F.col("lang")].alias("label"), words.alias("words")).filter(F.size("words") > 0), "teaching_words")
    step = F.greatest(F.size("words") - STRETCH_WORDS, F.lit(0)) / (STRETCHES - 1)
    stretch = F.transform(F.sequence(F.lit(0), F.lit(STRETCHES - 1)),
                          lambda k: F.slice("words", F.floor(k * step).cast("int") + 1, STRETCH_WORDS))
    stretches = (texts.select("label", F.explode(F.array_distinct(stretch)).alias("words"))
                 .select("label", F.size("words").alias("n_words"), F.array_join("words", " ").alias("words"))
                 .withColumn("place", F.xxhash64("words")))
    return texts, stretches


def learn_languages(labelled: DataFrame) -> LanguageModel:
    """A model of the languages in ``labelled`` (``text`` and ``lang``, without nulls)."""
    spark = labelled.sparkSession
    runtime.ship_package(spark)
    languages = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not languages:
        return LanguageModel.untrained([], np.empty(0, np.uint64), np.empty(0, np.int64))
    texts, stretches = _teaching_stretches(labelled, languages)
    sizes = {r["label"]: r["count"] for r in texts.groupBy("label").count().collect()}
    if not sizes:
        return LanguageModel.untrained([], np.empty(0, np.uint64), np.empty(0, np.int64))
    size = F.create_map(*(F.lit(x) for pair in sizes.items() for x in pair))
    typical = (texts.select("label", F.explode(F.array_distinct("words")).alias("word")).groupBy("word", "label").count()
               .withColumn("rate", F.col("count") / size[F.col("label")]).groupBy("word")
               .agg(F.sum("count").alias("n"), F.max_by("label", F.struct("rate", "label")).alias("label"),
                    (F.max("rate") / F.sum("rate")).alias("share"))
               .filter((F.col("n") >= LEXICON_DOCUMENTS) & (F.col("share") >= LEXICON_SHARE)).select("word", "label").toPandas())
    text = " ".join(typical["word"]).encode()
    hashes = span_hashes(text, *word_spans(text, _LETTERS))
    order = np.argsort(hashes)
    model = LanguageModel.untrained(sorted(languages), hashes[order], typical["label"].to_numpy(np.int64)[order])

    shards = min(SHARDS, sum(sizes.values()) // 200 + 1)
    stretches = saved(stretches.withColumn("shard", F.pmod("place", F.lit(shards))), "teaching_stretches")
    for _ in range(ROUNDS):
        # dealt by number, so that adaptive execution doesn't merge the small shards into one task
        fitted = (stretches.repartition(shards, "shard").groupBy("shard")
                  .applyInPandas(_fit_shard(spark.sparkContext.broadcast(model)), "part int, shard long, numbers binary"))
        parts = fitted.groupBy("part").applyInPandas(_mean, "part int, numbers binary").collect()
        model = model.with_numbers(np.frombuffer(b"".join(p.numbers for p in sorted(parts)), np.float32))
    return model


def _identify(shared):
    @F.arrow_udf("language string, share double, runs array<struct<start: long, end: long, language: string>>")
    def identify(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model: LanguageModel = shared.value
        names = pa.array(model.languages, pa.string())
        for batch in texts:
            mass = np.zeros((len(batch), len(model.languages)))
            rows, labels = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for of_row, text, starts, ends in batch_word_spans(batch, _LETTERS):
                if not len(of_row):
                    continue
                likely = model.label_words(text, starts, ends, of_row)
                for k, column in enumerate(likely.T):
                    mass[:, k] += np.bincount(of_row, column, len(batch))
                rows.append(of_row)
                labels.append(likely.argmax(axis=1))
            rows, labels = np.concatenate(rows), np.concatenate(labels)
            n_words = np.bincount(rows, minlength=len(batch))
            starts = np.flatnonzero(np.concatenate(([True], (rows[1:] != rows[:-1]) | (labels[1:] != labels[:-1])))[:len(rows)])
            ends = np.append(starts[1:], len(rows))[:len(starts)]
            before = (np.cumsum(n_words) - n_words)[rows[starts]]
            runs = pa.StructArray.from_arrays([pa.array(starts - before), pa.array(ends - before),
                                               names.take(pa.array(labels[starts]))], ["start", "end", "language"])
            offsets = np.searchsorted(rows[starts], np.arange(len(batch) + 1))
            best, none = mass.argmax(axis=1), n_words == 0
            yield pa.StructArray.from_arrays(
                [names.take(pa.array(best, mask=none)), pa.array(mass.max(axis=1) / np.maximum(n_words, 1), mask=none),
                 pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), runs)], ["language", "share", "runs"])
    return identify


def identify_languages(docs: DataFrame, labelled: DataFrame, column: str) -> DataFrame:
    """``docs`` with a struct ``column``: ``language``, ``share`` and ``runs``.

    ``labelled`` has ``text`` and ``lang``; rows with a null in either teach nothing.  Nothing but
    a text enters its result.  ``share`` is the part of its words in the
    language, from 0 to 1.  ``runs`` gives first word, end word and language of each stretch
    in one language; words are runs of letters.  A text that is null or has no letter has the
    language ``und``, a share of 0 and no runs, and so have all texts if nothing teaches.
    """
    spark = docs.sparkSession
    model = learn_languages(labelled.select("text", "lang").filter("text is not null and lang is not null"))
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    if not model.languages:
        lettered = F.lit(False)
        found = F.lit(None).cast("struct<language: string, share: double, runs: array<struct<start: long, end: long, language: string>>>")
    else:
        found = _identify(spark.sparkContext.broadcast(model))(F.lower("text").cast("binary"))
    none = F.struct(F.lit(UNDETERMINED).alias("language"), F.lit(0.0).alias("share"),
                    F.array().cast("array<struct<start: long, end: long, language: string>>").alias("runs"))
    return docs.withColumn(column, found).withColumn(column, F.when(lettered, F.col(column)).otherwise(none))


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of all documents, whose languages never teach."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main language of every document, learned from those outside a held-out fifth."""
    docs = spark.read.parquet(table_path(source_dir, "documents")).select("doc_id", "text", "lang")
    found = identify_languages(docs.drop("lang"), docs.filter(~held_out(F.col("doc_id"))), "found")
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("found.language").alias("lang_pred"),
                        F.round("found.share", 6).alias("score"))
