"""Model inference over text with Arrow-batched pandas UDFs, and subword-budget model input.

Classifier inference is the only per-text work that needs Python: each task
loads the model once (and a reused Python worker keeps it), receives texts
in Arrow batches and re-chunks them into model batches of ``batch_size``.
Rows are filtered and deduplicated before the UDF, so no text is scored
twice.  The output has the layout of the landed ``text_logits`` table, so a
run can be appended there and read by the scoring jobs.

Any callable ``model(texts, pairs) -> (n, 3) logits`` can be plugged in
through a zero-argument factory.  ``OnnxClassifier`` runs an exported
sequence classifier with its tokenizer file.  Without a model file the jobs
use ``LexiconStandIn``, a deterministic stand-in whose logits are sums of
word valences: it exercises the batching, label mapping and output layout
end to end, but it is not a financial-tone model and its scores say nothing
about sentiment quality.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentivol import runtime
from sentivol.functions.scores import ENTAILMENT_LABELS, TONE_LABELS
from sentivol.functions.text import clean_article
from sentivol.functions.times import parse_utc_datetime, utc_date
from sentivol.plans import news
from sentivol.sources.tables import read_table

ModelFactory = Callable[[], Callable[[list, list | None], np.ndarray]]

# Byte-level BPE vocabulary used for subword budgets.
DEFAULT_BPE_FILE = "byte_bpe_50k.tiktoken"
# Byte-level BPE pre-tokenization pattern (contractions, letters, digits, other, spaces).
BPE_PATTERN = (r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")

STANDIN_TONE_MODEL = "lexicon-standin-tone"
STANDIN_ENTAILMENT_MODEL = "lexicon-standin-entailment"

_MODELS: dict = {}


class LexiconStandIn:
    """Deterministic stand-in classifier: logits from summed lexicon valences.

    For each text, logit 0 is the total magnitude of negative valences, logit
    2 the total of positive valences and logit 1 a constant 1.0.  With a
    pair (zero-shot mode) only the first text is read.
    """

    def __init__(self, valences: dict[str, float]):
        self.valences = valences
        self._word = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")

    def __call__(self, texts: list, pairs: list | None = None) -> np.ndarray:
        out = np.zeros((len(texts), 3))
        for i, text in enumerate(texts):
            pos = neg = 0.0
            for w in self._word.findall((text or "").lower()):
                v = self.valences.get(w)
                if v is not None:
                    if v > 0:
                        pos += v
                    else:
                        neg -= v
            out[i] = (neg, 1.0, pos)
        return out


class OnnxClassifier:
    """Exported three-class sequence classifier run with onnxruntime.

    ``tokenizer_path`` is a tokenizers JSON file matching the model; inputs
    are padded and truncated to ``max_length`` tokens per batch.
    """

    def __init__(self, model_path: str, tokenizer_path: str, max_length: int = 512):
        import onnxruntime
        from tokenizers import Tokenizer
        self.session = onnxruntime.InferenceSession(model_path, providers=["CPUExecutionProvider"])
        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.tokenizer.enable_truncation(max_length)
        self.tokenizer.enable_padding()
        self.inputs = {i.name for i in self.session.get_inputs()}

    def __call__(self, texts: list, pairs: list | None = None) -> np.ndarray:
        batch = list(zip(texts, pairs)) if pairs is not None else list(texts)
        enc = self.tokenizer.encode_batch(batch)
        feed = {"input_ids": np.array([e.ids for e in enc], dtype=np.int64),
                "attention_mask": np.array([e.attention_mask for e in enc], dtype=np.int64)}
        if "token_type_ids" in self.inputs:
            feed["token_type_ids"] = np.array([e.type_ids for e in enc], dtype=np.int64)
        feed = {k: v for k, v in feed.items() if k in self.inputs}
        return np.asarray(self.session.run(None, feed)[0], dtype=np.float64)


def _cached(kind: str, query: str, factory: ModelFactory):
    """The model of this query; a worker keeps one of each kind, and drops it when another query starts."""
    if _MODELS.get(kind, (None,))[0] != query:
        _MODELS[kind] = query, factory()
    return _MODELS[kind][1]


def logits_column(text, pair, factory: ModelFactory, kind: str, batch_size: int = 64):
    """Column of logit arrays from a model applied in batches of ``batch_size``."""
    query = uuid.uuid4().hex

    @F.pandas_udf("array<double>")
    def score(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        model = _cached(kind, query, factory)
        for texts, pairs in batches:
            t = texts.tolist()
            p = None if pairs.isna().all() else pairs.fillna("").tolist()
            parts = [model(t[i:i + batch_size], None if p is None else p[i:i + batch_size])
                     for i in range(0, len(t), batch_size)]
            logits = np.vstack(parts) if parts else np.zeros((0, 3))
            yield pd.Series([row.tolist() for row in logits])
    return score(text, pair)


def _standin_factory(spark: SparkSession, source_dir: str) -> ModelFactory:
    """The stand-in with the valences of the lexicon, a dictionary that doesn't grow with the texts."""
    lexicon = read_table(spark, source_dir, "lexicon").filter(F.col("kind") == "valence")
    valences = {r["word"]: float(r["valence"]) for r in lexicon.select("word", "valence").collect()}
    return lambda: LexiconStandIn(valences)


def _model(spark: SparkSession, source_dir: str, model_path: str | None,
           tokenizer_path: str | None, max_length: int, standin_name: str):
    runtime.ship_package(spark)
    if model_path:
        spark.sparkContext.addFile(model_path)
        spark.sparkContext.addFile(tokenizer_path)
        m_name, t_name = os.path.basename(model_path), os.path.basename(tokenizer_path)

        def factory():
            return OnnxClassifier(SparkFiles.get(m_name), SparkFiles.get(t_name), max_length)
        return factory, os.path.splitext(m_name)[0]
    return _standin_factory(spark, source_dir), standin_name


def article_tone_inference(spark: SparkSession, source_dir: str, model_path: str | None = None,
                           tokenizer_path: str | None = None, batch_size: int = 64,
                           max_length: int = 512) -> DataFrame:
    """Three-class tone logits for every article's model-input text, one row per article."""
    factory, name = _model(spark, source_dir, model_path, tokenizer_path, max_length,
                           STANDIN_TONE_MODEL)
    inputs = news.model_input_frame(read_table(spark, source_dir, "news_articles"))
    texts = inputs.select("article_id", "finbert_text").dropDuplicates(["article_id"])
    logits = logits_column(F.col("finbert_text"), F.lit(None).cast("string"), factory,
                           "tone", batch_size)
    return texts.select(
        F.lit(news.ARTICLE_KIND).alias("doc_kind"), F.col("article_id").alias("doc_id"),
        F.lit(name).alias("model"), F.array(*[F.lit(c) for c in TONE_LABELS]).alias("labels"),
        logits.alias("logits"), F.current_timestamp().alias("scored_at"))


def headline_zero_shot_inference(spark: SparkSession, source_dir: str,
                                 model_path: str | None = None, tokenizer_path: str | None = None,
                                 batch_size: int = 64, max_length: int = 1024) -> DataFrame:
    """Entailment logits of each headline against its asset's hypothesis sentence.

    Headlines are matched to assets on the trimmed, upper-cased symbol; those
    of no known asset have no hypothesis, and null logits.
    """
    factory, name = _model(spark, source_dir, model_path, tokenizer_path, max_length,
                           STANDIN_ENTAILMENT_MODEL)
    heads = read_table(spark, source_dir, "headlines").filter(F.col("title").isNotNull())
    heads = heads.withColumn("symbol_key", news.normalized_symbol(F.col("symbol")))
    assets = read_table(spark, source_dir, "assets").select(
        news.normalized_symbol(F.col("symbol")).alias("symbol_key"), "hypothesis")
    pairs = heads.join(assets, "symbol_key", "left").select("headline_id", "title", "hypothesis")
    logits = logits_column(F.col("title"), F.col("hypothesis"), factory, "entailment",
                           batch_size)
    return pairs.select(
        F.lit(news.HEADLINE_KIND).alias("doc_kind"), F.col("headline_id").alias("doc_id"),
        F.lit(name).alias("model"),
        F.array(*[F.lit(c) for c in ENTAILMENT_LABELS]).alias("labels"),
        F.when(F.col("hypothesis").isNotNull(), logits).alias("logits"), F.current_timestamp().alias("scored_at"))


# ---------------------------------------------------------------- subword budget

def _bpe_encoder(path: str):
    if path.endswith(".model"):
        import sentencepiece
        sp = sentencepiece.SentencePieceProcessor(model_file=path)
        return sp.encode, sp.decode
    import tiktoken
    from tiktoken.load import load_tiktoken_bpe
    enc = tiktoken.Encoding(name=os.path.basename(path), pat_str=BPE_PATTERN,
                            mergeable_ranks=load_tiktoken_bpe(path), special_tokens={})
    return enc.encode_ordinary, enc.decode


def keep_last_tokens_column(text, tokenizer_name: str, max_tokens: int):
    """Struct of (text trimmed to its last ``max_tokens`` subword tokens, token count)."""
    query = uuid.uuid4().hex

    @F.pandas_udf("text string, n_tokens int")
    def trim(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encode, decode = _cached("tokenizer", query,
                                 lambda: _bpe_encoder(SparkFiles.get(tokenizer_name)))
        for texts in batches:
            kept, counts = [], []
            for t in texts.tolist():
                ids = encode(t)
                counts.append(len(ids))
                kept.append(t if len(ids) <= max_tokens else decode(ids[-max_tokens:]).strip(" "))
            yield pd.DataFrame({"text": kept, "n_tokens": counts})
    return trim(text)


def news_subword_model_input(spark: SparkSession, source_dir: str,
                             tokenizer_path: str | None = None,
                             max_tokens: int = 400) -> DataFrame:
    """Article model input with the cleaned body cut to its last ``max_tokens`` BPE tokens.

    Text within the budget is kept as is; longer text keeps its last tokens,
    decoded back to text.  The vocabulary file, by default the one in the folder that
    TOKENIZER_DIR names, is shipped to the workers.
    """
    tokenizer_path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_BPE_FILE)
    runtime.ship_package(spark)
    spark.sparkContext.addFile(tokenizer_path)
    name = os.path.basename(tokenizer_path)
    articles = news.articles_with_time(read_table(spark, source_dir, "news_articles"))
    timed = articles.filter(F.col("_ts").isNotNull())
    body = clean_article(F.col("article_text"))
    trimmed = timed.withColumn("_body", keep_last_tokens_column(body, name, max_tokens))
    return trimmed.select(
        "article_id", "symbol", "source", F.col("_ts").alias("date_time"),
        utc_date(F.col("_ts")).alias("date"), "title",
        F.concat(F.col("title"), F.lit(" [SEP] "), F.col("_body.text")).alias("finbert_text"),
        F.col("_body.n_tokens").alias("body_tokens"))


__all__ = ["article_tone_inference", "headline_zero_shot_inference", "news_subword_model_input",
           "LexiconStandIn", "OnnxClassifier", "logits_column", "parse_utc_datetime"]
