"""Score texts for toxicity with a bag-of-subwords classifier (Joulin et al., "Bag of tricks for efficient text
classification", 2017).

Each character n-gram of each word has an embedding. A text is represented by the mean of its embeddings, which a
linear softmax layer maps to a probability; both are trained jointly. An unseen misspelling shares most of its
n-grams, and therefore most of its embeddings, with the correctly spelled word.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, coalesce, col, lit

from placefill.llm import numerics, rows
from placefill.sources.scratch import materialize

SAMPLE_PER_CLASS = 3000
BUCKET_BITS = 22
DIMENSIONS = 8
NGRAM_LENGTHS = range(3, 7)

_STEPS, _RATE, _PENALTY = 80, 0.1, 1e-5
_PSEUDO_COUNT, _STANDARD_ERRORS = 2, 2
_WORD_BATCH_SIZE = 4096

# Parallel arrays with the word index and hash bucket of each n-gram.
_NGrams = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class ToxicityModel:
    """N-gram embeddings and a softmax layer. ``vectors`` holds the embeddings of ``buckets``; all others are zero."""

    buckets: np.ndarray
    vectors: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        # The output layer is linear, so apply it once per embedding instead of once per text average.
        margins = np.zeros(1 << BUCKET_BITS, np.float32)
        margins[self.buckets] = self.vectors @ (self.weights[:, 1] - self.weights[:, 0])
        averages = [
            bags.average(bags.grams(), margins)
            for bags in map(_Bags.of, numerics.iter_text_chunks(texts))
        ]
        return _sigmoid(np.concatenate(averages) + self.bias[1] - self.bias[0])

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` column from 0 to 1 that depends only on each document's full ``text``.

        Null and empty texts get the bias-only score, and identical texts get identical scores. An existing
        ``score`` column is replaced and other columns are preserved. Empty input gives empty output.
        """

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(self.probabilities(texts))

        return docs.withColumn("score", arrow_udf(score_batch, "double")("text"))


def train(
    docs: DataFrame,
    labels: DataFrame,
    sample_per_class: int = SAMPLE_PER_CLASS,
    sample_bytes: int = rows.SAMPLE_BYTES,
) -> ToxicityModel:
    """Fit a model on at most ``sample_per_class`` documents per class, limited to ``sample_bytes`` in total.

    ``docs`` has ``doc_id, text`` and ``labels`` has ``doc_id, toxic``. Other columns, null ids, null labels and
    labels without a document are ignored. Texts are deduplicated, and conflicting labels resolve to toxic. If
    either class is missing, the model gives every text the same score.
    """
    labeled = labels.select("doc_id", col("toxic").cast("boolean")).dropna()
    labeled = labeled.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    labeled = materialize(
        labeled.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    toxic, clean = (
        rows.bounded_sample(labeled.filter(cond), sample_per_class, "doc_id")
        for cond in ("toxic", "!toxic")
    )
    sample = (
        docs.select("doc_id", coalesce("text", lit("")).alias("text"))
        .join(broadcast(toxic.unionByName(clean)), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
    )
    sample = rows.limit_by_bytes(sample, "text", sample_bytes).toArrow()
    sample = sample.group_by("text").aggregate([("toxic", "max")]).sort_by("text")
    return fit(sample["text"].combine_chunks(), sample["toxic_max"].to_numpy())


def fit(texts: pa.Array, is_toxic: np.ndarray, seed: int = 0) -> ToxicityModel:
    """Jointly train the embeddings and softmax layer on in-memory texts, with balanced class weights.

    Abusive words are a few among hundreds, and n-grams far outnumber labels. Each embedding therefore has a
    zero-mean prior whose scale grows with the evidence that its n-gram separates the classes.
    """
    is_toxic = np.asarray(is_toxic, bool)
    weights, bias = np.random.default_rng(seed).normal(
        0, 0.5, (DIMENSIONS, 2)
    ), np.zeros(2)
    if is_toxic.all() or not is_toxic.any():
        bias = np.log([1 + np.sum(~is_toxic), 1 + np.sum(is_toxic)])
        return ToxicityModel(np.empty(0, int), np.empty((0, DIMENSIONS)), weights, bias)

    bags = _Bags.of(texts.fill_null(""))
    buckets, scales = _prior_widths(bags, is_toxic)
    bags, ngrams = bags.only(buckets)
    scales /= bags.average([ngrams], scales)[is_toxic].mean() or 1
    sample_weights = np.where(is_toxic, 0.5 / is_toxic.sum(), 0.5 / (~is_toxic).sum())
    unscaled_vectors = np.zeros((len(buckets), DIMENSIONS))

    def compute_gradients() -> tuple[np.ndarray, ...]:
        weight_diff = weights[:, 1] - weights[:, 0]
        margins = (
            bags.average([ngrams], scales * (unscaled_vectors @ weight_diff))
            + bias[1]
            - bias[0]
        )
        errors = sample_weights * (_sigmoid(margins) - is_toxic)
        bucket_gradients = scales * bags.spread(
            [ngrams], errors / bags.sizes, len(buckets)
        )
        return (
            np.outer(bucket_gradients, weight_diff) + _PENALTY * unscaled_vectors,
            np.outer(bucket_gradients @ unscaled_vectors, [-1, 1]) + _PENALTY * weights,
            errors.sum() * np.array([-1, 1]),
        )

    numerics.minimize_adam(
        [unscaled_vectors, weights, bias], compute_gradients, _STEPS, _RATE
    )
    return ToxicityModel(
        buckets, (unscaled_vectors * scales[:, None]).astype(np.float32), weights, bias
    )


@dataclass(frozen=True)
class _Bags:
    """Tokenized texts whose n-grams are extracted once per distinct word. ``sizes`` counts the n-grams per text."""

    words: pa.Array
    token_text: np.ndarray
    token_word: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Bags":
        tokens = pc.utf8_split_whitespace(texts)
        raw_words = tokens.flatten().dictionary_encode()
        words = pc.utf8_lower(
            pc.ascii_trim(raw_words.dictionary, punctuation)
        ).dictionary_encode()
        token_text = pc.list_parent_indices(tokens).to_numpy()
        token_word = words.indices.take(raw_words.indices).to_numpy()
        padded_lengths = pc.utf8_length(words.dictionary).to_numpy() + 2
        ngrams_per_word = sum(
            np.maximum(padded_lengths - length + 1, 0) for length in NGRAM_LENGTHS
        )
        sizes = np.bincount(token_text, ngrams_per_word[token_word], len(texts))
        return cls(words.dictionary, token_text, token_word, np.maximum(sizes, 1))

    def grams(self) -> Iterator[_NGrams]:
        """Yield all n-grams, in batches of ``_WORD_BATCH_SIZE`` words."""
        for offset in range(0, len(self.words), _WORD_BATCH_SIZE):
            word_ids, bucket_ids = hash_subwords(
                self.words.slice(offset, _WORD_BATCH_SIZE)
            )
            yield offset + word_ids, bucket_ids

    def only(self, buckets: np.ndarray) -> tuple["_Bags", _NGrams]:
        """Filter the tokens and n-grams to those that use ``buckets``, and reindex the buckets from zero."""
        bucket_index = np.full(1 << BUCKET_BITS, -1, np.int32)
        batches = [np.empty((2, 0), int)]
        bucket_index[buckets] = np.arange(len(buckets))
        for word_ids, bucket_ids in self.grams():
            batches.append(
                np.stack([word_ids, bucket_index[bucket_ids]])[
                    :, bucket_index[bucket_ids] >= 0
                ]
            )
        word_ids, bucket_ids = np.hstack(batches)
        mask = np.isin(self.token_word, word_ids, kind="table")
        return replace(
            self, token_text=self.token_text[mask], token_word=self.token_word[mask]
        ), (word_ids, bucket_ids)

    def average(
        self, ngrams: Iterable[_NGrams], bucket_values: np.ndarray
    ) -> np.ndarray:
        """Return the mean of ``bucket_values`` over each text's n-grams."""
        word_sums = np.zeros(len(self.words))
        for word_ids, bucket_ids in ngrams:
            np.add.at(word_sums, word_ids, bucket_values[bucket_ids].astype(float))
        return (
            np.bincount(self.token_text, word_sums[self.token_word], len(self.sizes))
            / self.sizes
        )

    def spread(
        self, ngrams: Iterable[_NGrams], values: np.ndarray, num_buckets: int
    ) -> np.ndarray:
        """Sum the per-text ``values`` by bucket, counting each n-gram occurrence."""
        word_sums = np.bincount(
            self.token_word, values[self.token_text], len(self.words)
        )
        sums = np.zeros(num_buckets)
        for word_ids, bucket_ids in ngrams:
            np.add.at(sums, bucket_ids, word_sums[word_ids])
        return sums


def hash_subwords(words: pa.Array) -> _NGrams:
    """Return the word index and hash bucket of each character n-gram, after adding word boundary markers."""
    padded = "".join(f"<{word}>" for word in words.to_pylist())
    code_points = np.frombuffer(padded.encode("utf-32-le"), "<u4")
    word_ids = np.repeat(
        np.arange(len(words), dtype=np.int32), pc.utf8_length(words).to_numpy() + 2
    )
    hashes = np.zeros(len(code_points) + 1, np.uint64)
    ngram_word_ids = []
    buckets = []
    for length in range(1, NGRAM_LENGTHS.stop):
        hashes = (
            hashes[:-1] ^ hashes[:-1] >> np.uint64(29) ^ code_points[length - 1 :]
        ) * numerics.HASH_MULTIPLIER
        if length in NGRAM_LENGTHS:
            within_word = word_ids[: len(hashes)] == word_ids[length - 1 :]
            ngram_word_ids.append(word_ids[: len(hashes)][within_word])
            buckets.append(
                (hashes[within_word] >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)
            )
    return np.concatenate(ngram_word_ids), np.concatenate(buckets)


def _prior_widths(bags: _Bags, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets significantly overrepresented in toxic texts, with their excess log frequency ratios."""
    n_toxic, n_clean = (
        bags.spread(bags.grams(), mask.astype(float), 1 << BUCKET_BITS)
        for mask in (toxic, ~toxic)
    )
    toxic_share = (n_toxic.sum() + 1) / (n_toxic.sum() + n_clean.sum() + 2)
    buckets = np.flatnonzero(n_toxic)
    n_toxic = n_toxic[buckets]
    n_clean = n_clean[buckets]
    log_ratio = np.log(
        (n_toxic / toxic_share + _PSEUDO_COUNT)
        / (n_clean / (1 - toxic_share) + _PSEUDO_COUNT)
    )
    lower_bound = log_ratio - _STANDARD_ERRORS / np.sqrt(n_toxic + 1)
    return buckets[lower_bound > 0], lower_bound[lower_bound > 0]


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    """Compute the logistic function, i.e. a two-class softmax whose logits differ by ``margin``."""
    return 0.5 + 0.5 * np.tanh(margin / 2)
