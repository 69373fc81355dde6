"""Score document quality using only Spark's built-in functions.

Two multinomial models over hashed unigrams and bigrams are fitted, one on trusted documents and one
on the full raw corpus (Xie et al., 2023). A document's score is its length-normalized log-likelihood
ratio between the two. Low-quality text consists of n-grams that occur in the corpus but not in
trusted text, so it scores well below 0, while other text scores near 0.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_repeat,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    concat_ws,
    explode,
    explode_outer,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    log,
    pmod,
    regexp_count,
    regexp_extract_all,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from streamgauge.llm.corpus import sample_by_id_hash, with_fields
from streamgauge.operators.lookup import find_hot_keys, with_salt_counts

# Java regular expressions match only ASCII whitespace by default.
_WORD = r"\S+"
_SYMBOL = r"[#*$%&|<>]"
_TOKEN = r"\p{javaLetterOrDigit}+|\p{Punct}+|\S"
_SMOOTHING = 2.0
_MAX_TRUSTED_PARTITIONS = 500


def score_quality(
    docs: DataFrame,
    trusted: DataFrame,
    *,
    threshold: float = -0.35,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    buckets: int = 1 << 14,
) -> DataFrame:
    """Add text metrics, a ``log_ratio`` score against the ``trusted`` texts, and quality flags.

    The metrics come from :func:`compute_text_metrics`. ``base_failed`` is true if a document has
    fewer than ``min_words`` words or more than ``max_repeat_percent`` percent repeated words.
    ``kept`` is true if it passes both checks and its log ratio (in nats per n-gram, rounded to six
    decimal places) is at least ``threshold``.

    Null text is treated as empty, with all metrics and the ratio equal to 0. Without trusted text,
    every ratio is 0. Identical texts get the same flags, whether their ids are distinct, duplicated
    or null.
    """
    ratio = log_ratio(_text_or_empty(), compute_ngram_weights(docs, trusted, buckets))
    metrics = _evaluate_once(
        compute_text_metrics(_text_or_empty()),
        lambda x: x.withField("log_ratio", ratio),
    )
    # The generator blocks predicate pushdown, which would otherwise recompute the metrics.
    scored = with_fields(docs, explode_outer(array(metrics)))
    n_words = col("n_words")
    n_repeat_words = col("n_repeat_words")
    base_failed = (n_words < min_words) | (
        100 * n_repeat_words > max_repeat_percent * n_words
    )
    passes_filter = ~base_failed & (col("log_ratio") >= threshold)
    return scored.withColumns({"base_failed": base_failed, "kept": passes_filter})


def select_trusted_documents(
    docs: DataFrame, labels: DataFrame, limit: int = 1_000_000
) -> DataFrame:
    """Return the documents labeled with ``quality`` 1, for fitting the trusted model.

    If more than ``limit`` ids qualify, ``limit`` are sampled by hash to bound the broadcast size.
    """
    trusted_ids = labels.filter(col("quality") == 1).select("doc_id").distinct()
    matched_ids = trusted_ids.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    return docs.join(
        broadcast(sample_by_id_hash(matched_ids, limit)), "doc_id", "left_semi"
    )


def compute_ngram_weights(
    raw: DataFrame, trusted: DataFrame, buckets: int
) -> list[float]:
    """Return each hash bucket's log probability ratio of trusted text to the raw corpus.

    Both counts are smoothed at the scale of the trusted text, so sparse buckets get a weight near 0.
    Duplicates of a text that make up over 0.1% of all rows are downweighted to count as one document,
    so that a good text is not penalized for being common. Each task emits one row per bucket,
    regardless of its input size.
    """

    def count_ngrams(docs: DataFrame, count_col: str) -> DataFrame:
        texts = docs.select(
            _text_or_empty().alias("text"), xxhash64(_text_or_empty()).alias("digest")
        )
        copy_count = F.count("*").alias("copies")
        hot_keys = find_hot_keys(
            texts, "digest", partitions=_MAX_TRUSTED_PARTITIONS, figures=[copy_count]
        )
        row_weight = (1 / coalesce("copies", lit(1))).alias("share")
        tokenized = with_salt_counts(texts, hot_keys).select(
            row_weight, _tokenize(col("text")).alias("token")
        )
        token = col("token")
        zipped = arrays_zip(token, _next_tokens(token).alias("next"))
        bigrams = tokenized.select("share", inline(zipped))
        bucket = explode(array(*_ngram_buckets(token, col("next"), buckets))).alias(
            "bucket"
        )
        weighted_count = F.round(F.sum("share")).alias(count_col)
        return bigrams.select("share", bucket).groupBy("bucket").agg(weighted_count)

    counts = (
        count_ngrams(raw, "raw")
        .join(count_ngrams(trusted, "trusted"), "bucket", "full")
        .fillna(0)
    )
    raw_total, trusted_total = (
        F.sum(name).over(Window.partitionBy()) for name in ("raw", "trusted")
    )
    expected = col("raw") * (trusted_total / greatest(raw_total, lit(1)))
    weight = log((col("trusted") + _SMOOTHING) / (expected + _SMOOTHING))
    weights = dict(counts.select("bucket", F.round(weight, 3)).collect())
    return [weights.get(bucket, 0.0) for bucket in range(buckets)]


def log_ratio(text: Column, weights: Sequence[float]) -> Column:
    """Return the mean weight of a text's unigrams and bigrams, including the end-of-text bigram."""
    weight_lookup = split(lit(",".join(map(str, weights))), ",").cast("array<double>")

    def score_token(token: Column, next_token: Column) -> Column:
        unigram_bucket, bigram_bucket = _ngram_buckets(token, next_token, len(weights))
        return weight_lookup[unigram_bucket] + weight_lookup[bigram_bucket]

    def mean_weight(tokens: Column) -> Column:
        total = aggregate(
            zip_with(tokens, _next_tokens(tokens), score_token), lit(0.0), add
        )
        return total / greatest(2 * size(tokens), lit(1))

    return F.round(_evaluate_once(_tokenize(text), mean_weight), 6)


def compute_text_metrics(text: Column) -> Column:
    """Return a struct of counts used to detect boilerplate and spam.

    - ``n_words``: number of words.
    - ``word_chars``: total code points in those words.
    - ``n_symbols``: number of markup symbols.
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: number of words covered by a trigram that occurs more than once.
    """

    def build_metrics(words: Column) -> Column:
        lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(_SYMBOL)),
            "n_dup_lines": _evaluate_once(
                lines, lambda arr: size(arr) - size(array_distinct(arr))
            ),
            "n_repeat_words": _count_repeated_trigram_words(words),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return _evaluate_once(regexp_extract_all(text, lit(_WORD), 0), build_metrics)


def _count_repeated_trigram_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams, sorting to make duplicates adjacent.

    Sorting integers is much cheaper than sorting strings, so only trigrams with a duplicate hash are
    compared as strings.
    """

    def trigram_at(start: Column) -> list[Column]:
        return [words[start], words[start + 1], words[start + 2]]

    def encode_key(_: Column, start: Column) -> Column:
        return shiftleft(xxhash64(*trigram_at(start)), 32).bitwiseOR(start)

    def decode_key(key: Column) -> Column:
        start = key.bitwiseAND(0xFFFFFFFF).cast("int")
        return struct(
            concat_ws(" ", *trigram_at(start)).alias("words"), start.alias("start")
        )

    keys = transform(array_repeat(lit(0), size(words) - 2), encode_key)
    candidates = transform(
        _filter_duplicates_by_key(keys, lambda key: shiftright(key, 32)), decode_key
    )
    starts = _filter_duplicates_by_key(
        candidates, lambda candidate: candidate["words"]
    )["start"]
    covered_positions = flatten(
        transform(starts, lambda start: array(start, start + 1, start + 2))
    )
    return size(array_distinct(covered_positions))


def _filter_duplicates_by_key(
    values: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the elements whose key occurs more than once. Elements must sort by that key first."""

    def keep_duplicates(sorted_values: Column) -> Column:
        def matches_neighbor(value: Column, idx: Column) -> Column:
            return key(value).isin(
                *(key(get(sorted_values, idx + offset)) for offset in (-1, 1))
            )

        return F.filter(sorted_values, matches_neighbor)

    return _evaluate_once(sort_array(values), keep_duplicates)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` references it in a loop."""
    return transform(array(value), func)[0]


def _text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def _tokenize(text: Column) -> Column:
    return regexp_extract_all(text, lit(_TOKEN), 0)


def _next_tokens(tokens: Column) -> Column:
    return F.slice(tokens, 2, size(tokens))


def _ngram_buckets(token: Column, next_token: Column, buckets: int) -> list[Column]:
    ngrams = [token], [token, coalesce(next_token, lit(""))]
    return [pmod(F.hash(*ngram), lit(buckets)) for ngram in ngrams]
