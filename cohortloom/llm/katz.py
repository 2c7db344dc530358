"""Text scoring with a Katz backoff model (Katz, 1987) whose tables are sharded across the cluster.

    P(w | h) = (c(h w) - discount(c(h w))) / total(h)        if h w was seen
               backoff(h) P(w | h without its first word)    otherwise

Low counts are discounted using the Good-Turing estimate. `backoff(h)` redistributes exactly the discounted
mass over the words never seen after h, so every distribution sums to 1. The discounted unigram mass goes to
a single unknown word. If all counts of a history are too high to be discounted, its total is incremented by
one so that no word has zero probability after it. N-grams are not pruned.

A model is a directory of Parquet tables: `vocabulary`; `ngrams`, partitioned by order, with one row of packed
counts per shard; and `contexts`, partitioned by order, with the total and backoff weight of every history
that depends on more than one shard. The remaining weights are derived exactly from their shard's counts.
During scoring, each token is shuffled once, to the shard that can resolve it at every order. Only a bounded
number of the most frequent words is sent to all tasks. The rest are resolved by a join with the vocabulary.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.functions.sql import aliased_exprs
from cohortloom.llm import ngram_shards as shards
from cohortloom.llm.batches import select_id_and_text
from cohortloom.llm.ngram_shards import (
    CONTEXTS,
    NGRAMS,
    TOKENS,
    Discounts,
    SaltPlan,
    ShardLayout,
)
from cohortloom.llm.parcels import shuffle_parcels, produce_parcels
from cohortloom.operators.joins import join_lookup
from cohortloom.operators.ranking import union_all
from cohortloom.session import releasing_shuffles
from cohortloom.sources.filesystem import FileSystem
from cohortloom.sources.scratch import materialize

_NGRAMS_SCHEMA = "shard long, tokens long, spectrum array<long>, parcel binary, n long"
_BACKOFF_SUMS_SCHEMA = "history long, shorter long, is_spread boolean, shard long, key long, seen long, freed double, kept double"
_SHARDS_PER_FILE = 16
_MAX_SKEWED_SHARDS = 4096
# Maximum tokens scored per task, as a multiple of the training tokens per shard.
_SHARDS_PER_SALT = 4


class ModelSummary(NamedTuple):
    """Model settings and corpus totals. `spectrum` holds the number of words seen once, twice and so on."""

    order: int
    shard_tokens: int
    documents: int
    tokens: int
    words: int
    common_above: int
    spectrum: list[int]


def good_turing(spectrum: Sequence[int]) -> Discounts:
    """Compute Katz discounts from the number of n-grams seen once, twice, ... up to the discount cutoff plus one.

    Sparse or heavily duplicated text can produce discounts that are negative or consume the whole count.
    The cutoff is then lowered, and if no cutoff works, only counts of one are discounted, by 0.5.
    """
    for cutoff in range(len(spectrum) - 1, 1, -1):
        if (
            all(spectrum[:cutoff])
            and (correction := (cutoff + 1) * spectrum[cutoff] / spectrum[0]) < 1
        ):
            estimates = {
                count: (count + 1) * spectrum[count] / spectrum[count - 1]
                for count in range(1, cutoff + 1)
            }
            discounts = {
                count: (count - estimate) / (1 - correction)
                for count, estimate in estimates.items()
            }
            if all(
                1e-9 < discount < count - 1e-9 for count, discount in discounts.items()
            ):
                return Discounts(list(discounts.values()))
    return Discounts([0.5])


def fit_katz(
    documents: DataFrame,
    folder: str,
    order: int = 3,
    max_discounted: int = 5,
    shard_tokens: int = 600_000,
    common_words: int = 1 << 19,
) -> KatzModel:
    """Count all n-grams up to `order` (at least 2) and write the model to a new `folder`.

    Texts are split on ASCII whitespace, A to Z are lowercased, and an end token is appended to each text.
    Null texts are treated as empty, and every row is counted regardless of its id. Counts up to `max_discounted`
    are discounted. `shard_tokens` and `common_words` only control partitioning and do not affect probabilities.
    Extra columns are ignored, and empty input produces a model that contains only the unknown word.
    """
    if order < 2:
        raise ValueError("a backoff model needs an order of 2 or more")
    spark = documents.sparkSession
    texts = select_id_and_text(documents).select("text")
    with releasing_shuffles(spark):
        word_counts = texts.mapInArrow(shards.count_words, "key long, count long")
        word_counts.groupBy("key").agg(
            *aliased_exprs(count="sum(count)")
        ).write.parquet(f"{folder}/vocabulary")
        # Safe to collect: N tokens have fewer than sqrt(2 N) distinct word counts.
        histogram = (
            spark.read.parquet(f"{folder}/vocabulary")
            .groupBy(F.col("count").alias("times"))
            .count()
        )
        frequencies, n_words = (
            column.to_numpy()
            for column in histogram.toArrow().sort_by([("times", "descending")]).columns
        )
        summary = ModelSummary(
            order,
            shard_tokens,
            documents=texts.count(),
            tokens=int(frequencies @ n_words),
            words=int(n_words.sum()),
            common_above=int(
                frequencies[np.cumsum(n_words) > common_words].max(initial=0)
            ),
            spectrum=[
                int(n_words[frequencies == count].sum())
                for count in range(1, max_discounted + 2)
            ],
        )
        model = KatzModel(spark, folder, summary)
        _write_ngrams(model, texts, max_discounted)
        for ngram_order in range(2, order + 1):
            _compute_backoff_weights(model, ngram_order).write.parquet(
                f"{folder}/contexts/n={ngram_order}"
            )
    FileSystem(spark, folder).write_text(
        f"{folder}/summary.json", json.dumps(summary._asdict())
    )
    return model


class KatzModel:
    """A Katz backoff model backed by the tables that `fit_katz` wrote to `folder`."""

    def __init__(
        self, spark: SparkSession, folder: str, summary: ModelSummary | None = None
    ) -> None:
        self.spark, self.folder = spark, folder
        self.summary = summary or ModelSummary(
            **json.loads(FileSystem(spark, folder).read_text(f"{folder}/summary.json"))
        )
        self.word_discounts = good_turing(self.summary.spectrum)
        discounted_mass = sum(
            discount * n_words
            for discount, n_words in zip(
                self.word_discounts.freed, self.summary.spectrum
            )
        )
        self.word_total = self.summary.tokens + (discounted_mass == 0)
        self.unknown_probability = (discounted_mass or 1) / self.word_total

    def score(self, documents: DataFrame, n_passes: int = 3) -> DataFrame:
        """Return `n_tokens`, `n_known` (tokens seen in training), `base_score` and `score` for each `doc_id`.

        `score` is the log10 probability of the full text, without truncation. `base_score` is the same measure
        under a baseline unigram model with add-one smoothing. A null or empty text consists of only the end token.
        Rows that share an id, including duplicates, belong to one document and their metrics are summed.
        Rows with a null id are dropped, extra columns are ignored, and empty input returns no rows.

        Shards are processed in `n_passes` passes. Each pass rereads the texts but needs only its share of disk space.
        """
        texts = select_id_and_text(documents).where("doc_id IS NOT NULL")
        size_ratio = texts.count() / max(self.summary.documents, 1)
        n_partitions = math.ceil(self.layout.shards * size_ratio) or 1
        score_tokens = partial(
            shards.score_tokens,
            self.layout,
            self.discounts,
            self.word_total,
            n_partitions,
        )
        schema = "doc_id long, key long, tokens long, waiting double, log_counts double, score double"
        partial_sums = []
        for pass_index in range(min(n_passes, self.layout.shards)):
            shard_inputs = self._tokens_and_tables(
                texts, size_ratio, range(pass_index, self.layout.shards, n_passes)
            )
            scored = shuffle_parcels(
                produce_parcels(shard_inputs, score_tokens, TOKENS, n_partitions),
                n_partitions,
            )
            with releasing_shuffles(self.spark):
                partial_sums.append(
                    materialize(scored.mapInArrow(shards.document_sums, schema), "sums")
                )
        sums = union_all(*partial_sums)

        known_prob_sql = f"{self.word_discounts.kept_sql('count')} / {self.word_total}"
        unknown_prob_sql = f"if(key < 0, 1D, {self.unknown_probability!r}D)"
        base_total = self.summary.tokens + self.summary.words + 1
        agg_exprs = aliased_exprs(
            n_tokens="sum(tokens)",
            n_known="sum(if(key = 0 OR count IS NOT NULL, tokens, 0))",
            base_score=f"sum(log_counts + tokens * (log10(coalesce(count, 0) + 1) - log10({base_total})))",
            score=f"sum(score + waiting * log10(coalesce({known_prob_sql}, backoff, {unknown_prob_sql})))",
        )
        weights = (
            self.contexts().where("is_spread").selectExpr("history AS key", "backoff")
        )
        return (
            _join_lookup_table(sums, union_all(self.vocabulary, weights), "doc_id")
            .groupBy("doc_id")
            .agg(*agg_exprs)
        )

    @cached_property
    def vocabulary(self) -> DataFrame:
        """The vocabulary table, with each word's `key` and `count`."""
        return self.spark.read.parquet(f"{self.folder}/vocabulary")

    @cached_property
    def ngrams(self) -> DataFrame:
        return self.spark.read.schema(_NGRAMS_SCHEMA).parquet(f"{self.folder}/ngrams")

    def contexts(self) -> DataFrame:
        """Read each stored `history` with its order `n`, `shards`, `total`, `unseen` probability mass and `backoff` weight."""
        return self.spark.read.parquet(f"{self.folder}/contexts")

    @cached_property
    def layout(self) -> ShardLayout:
        frequent_words = (
            self.vocabulary.where(F.col("count") > self.summary.common_above)
            .select("key", "count")
            .toArrow()
        )
        ranked = frequent_words.sort_by([("count", "descending"), ("key", "ascending")])
        keys = ranked["key"].to_numpy()
        counts = ranked["count"].to_numpy()
        n_shards = math.ceil(self.summary.tokens / self.summary.shard_tokens) or 1
        return ShardLayout(
            self.summary.order, n_shards, self.summary.shard_tokens, keys, counts
        )

    @cached_property
    def discounts(self) -> list[Discounts]:
        """The discounts for each n-gram order, starting with unigrams."""
        spectrum_rows = (
            self.ngrams.select("n", F.posexplode("spectrum"))
            .groupBy("n", "pos")
            .sum("col")
            .collect()
        )
        orders = range(2, self.summary.order + 1)
        spectra = (
            [n_ngrams for n, _, n_ngrams in sorted(spectrum_rows) if n == order]
            for order in orders
        )
        return [self.word_discounts, *map(good_turing, spectra)]

    def _tokens_and_tables(
        self, texts: DataFrame, size_ratio: float, shard_ids: range
    ) -> DataFrame:
        """Return shuffled parcels that co-locate model tables and tokens for each salt of each shard in `shard_ids`.

        A shard that was skewed in training, for example by a very frequent bigram, gets several salts.
        Tokens are streamed through each task, so misestimating the skew affects run time but not memory use.
        """
        layout = self.layout
        salts_per_token = size_ratio / (_SHARDS_PER_SALT * self.summary.shard_tokens)
        shard_salts = self.ngrams.where("n = 2").select(
            "shard", (F.floor(F.col("tokens") * salts_per_token) + 1).alias("lanes")
        )
        largest_shards = (
            shard_salts.orderBy(F.desc("lanes"), "shard")
            .limit(_MAX_SKEWED_SHARDS)
            .toArrow()
        )
        salt_counts = pd.Series(
            largest_shards["lanes"].to_numpy(), largest_shards["shard"].to_numpy()
        )
        salt_plan = SaltPlan(salt_counts, min(salt_counts, default=1))

        shard_filter = f"shard % {shard_ids.step} = {shard_ids.start}"
        counts = self.ngrams.where(f"n = {layout.order} AND {shard_filter}")
        weights = self.contexts().selectExpr(
            "explode(shards) AS shard", "history", "total", "unseen", "backoff"
        )
        salt_lookup = F.broadcast(
            self.spark.createDataFrame(
                largest_shards, shard_salts.schema
            ).withColumnRenamed("shard", "address")
        )
        replicated_tables = (
            counts.selectExpr("shard AS address", f"{NGRAMS} AS kind", "parcel")
            .union(
                produce_parcels(
                    weights.where(shard_filter),
                    shards.deal_contexts,
                    CONTEXTS,
                    layout.shards,
                )
            )
            .join(salt_lookup, "address", "left")
            .selectExpr(
                "*",
                f"explode(sequence(0, coalesce(lanes, {salt_plan.usual}) - 1)) AS lane",
            )
            .selectExpr(
                f"address + {layout.shards} * lane AS address", "kind", "parcel"
            )
        )
        n_addresses = layout.shards * max(salt_counts, default=1)
        n_tasks = len(shard_ids) * salt_plan.usual + sum(salt_counts - salt_plan.usual)
        tokens = produce_parcels(
            texts,
            partial(shards.deal_tokens, layout, salt_plan, shard_ids),
            TOKENS,
            n_addresses,
        )
        return shuffle_parcels(replicated_tables.union(tokens), n_tasks)


def _join_lookup_table(
    df: DataFrame, lookup_df: DataFrame, salt_column: str
) -> DataFrame:
    """Left join `lookup_df` on `key`. Rows with key 0 need no lookup and are salted to avoid skew."""
    join_key = F.when(
        F.col("key") == 0, F.shiftrightunsigned(F.xxhash64(salt_column), 2)
    ).otherwise(F.col("key"))
    return df.withColumn("lookup", join_key).join(
        lookup_df.withColumnRenamed("key", "lookup"), "lookup", "left"
    )


def _write_ngrams(model: KatzModel, texts: DataFrame, max_discounted: int) -> None:
    layout = model.layout
    partial_counts = shuffle_parcels(
        produce_parcels(
            texts, partial(shards.count_ngrams, layout), NGRAMS, layout.shards
        ),
        layout.shards,
    )
    merged = partial_counts.mapInArrow(
        partial(shards.merge_counts, layout, max_discounted), _NGRAMS_SCHEMA
    )
    merged.write.option("maxRecordsPerFile", _SHARDS_PER_FILE).parquet(
        f"{model.folder}/ngrams", partitionBy="n"
    )


def _compute_backoff_weights(model: KatzModel, order: int) -> DataFrame:
    """Compute each history's backoff weight: its unseen mass divided by the lower-order mass of the same words."""
    ngrams = model.ngrams.where(
        f"n = {order} AND (n = 2 OR shard < {model.layout.spread_shards()})"
    )
    sum_contexts = partial(shards.sum_contexts, model.layout, model.discounts, order)
    sums = ngrams.select("shard", "parcel").mapInArrow(
        sum_contexts, _BACKOFF_SUMS_SCHEMA
    )
    if order == 2:
        discounted_count = F.expr(
            f"coalesce({model.word_discounts.kept_sql('count')}, kept)"
        )
        sums = _join_lookup_table(sums, model.vocabulary, "history").withColumn(
            "kept", discounted_count
        )
    contexts = sums.groupBy("history", "shorter", "is_spread").agg(
        *aliased_exprs(
            total="double(sum(seen) + int(sum(freed) = 0))",
            freed="if(sum(freed) = 0, 1, sum(freed))",
        ),
        # A one-word history spans its whole shard range, while a longer history occurs in only a few of those shards.
        *aliased_exprs(
            kept="sum(kept)",
            shards=(
                "sequence(min(shard), max(shard))"
                if order == 2
                else "collect_list(shard)"
            ),
        ),
    )
    if order == 2:
        unigram_columns = {
            "shorter_total": F.lit(model.word_total),
            "shorter_unseen": F.lit(model.unknown_probability),
        }
        contexts = contexts.withColumns(unigram_columns)
    else:
        lower_order_columns = aliased_exprs(
            shorter="history", shorter_total="total", shorter_unseen="unseen"
        )
        contexts = join_lookup(
            contexts,
            model.contexts()
            .where(f"n = {order - 1} AND is_spread")
            .select(lower_order_columns),
            "shorter",
        )
    # Clamp to guard against rounding error: the remaining mass is never below the lower-order unseen mass.
    remaining_mass_sql = "greatest(1 - kept / shorter_total, shorter_unseen)"
    output_exprs = (
        "total",
        "freed / total AS unseen",
        f"freed / total / {remaining_mass_sql} AS backoff",
    )
    return contexts.selectExpr("history", "is_spread", "shards", *output_exprs)
