"""Suggest a codelist term for a dictionary code based on the words in its description."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cohortloom.functions.sql import aliased_exprs
from cohortloom.operators.joins import join_lookup
from cohortloom.session import parallelism
from cohortloom.sources.scratch import materialize

# Add an empty token to every description. It acts as a prior when none of the words are known.
_WORDS_EXPR = r"array_union(regexp_extract_all(lower(description), r'[\p{L}\p{N}]+', 0), array(''))"


def suggest_terms(codes: DataFrame) -> DataFrame:
    """Predict a `suggested_term` and its `confidence` from `medcodeid, description, listed_term, held_out` rows.

    Each word votes for a term, weighted by the squared fraction of its training codes that have that term, so a
    word specific to one term outweighs many common words. Confidence is the top term's vote share, smoothed to
    stay low when there are few votes. Descriptions with only unseen words fall back to the most frequent term.
    """
    key_columns = ["medcodeid", "listed_term", "held_out"]
    repartitioned = codes.repartition(parallelism(codes.sparkSession), "medcodeid")
    words = repartitioned.selectExpr(*key_columns, f"explode({_WORDS_EXPR}) AS word")
    votes = (
        words.filter("listed_term IS NOT NULL AND NOT held_out")
        .groupBy("word", *aliased_exprs(term="listed_term"))
        .count()
        .selectExpr(
            "word",
            "term",
            "cast(pow(count / (sum(count) OVER (PARTITION BY word) + 1), 2) AS decimal(8, 7)) AS vote",
            "row_number() OVER (PARTITION BY word ORDER BY count DESC, term) AS rank",
        )
        .filter("word != '' OR rank = 1")
    )
    return (
        join_lookup(words, materialize(votes, "votes"), "word", "left")
        .groupBy(*key_columns, "term")
        .agg(*aliased_exprs(votes="sum(vote)"))
        .groupBy(*key_columns)
        .agg(
            *aliased_exprs(
                suggested_term="min_by(term, struct(votes IS NULL, -votes, term))",
                confidence="double(max(votes)) / (double(sum(votes)) + 0.25D)",
            )
        )
    )
