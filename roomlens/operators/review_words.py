"""What guests write about in one neighbourhood more than elsewhere."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A word: letters with their combining marks, in any script.
WORD = r"[\p{L}\p{M}]+"


def review_words(comments: Column | str) -> Column:
    """Distinct lower-case words of a comment; line-break tags separate words."""
    text = F.replace(F.lower(comments), F.lit("<br/>"), F.lit(" "))
    return F.array_distinct(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)))


def log_likelihood(counts: list[list[Column]]) -> Column:
    """Dunning's statistic of a table of two rows and two columns: how far the counts are from what its totals suggest."""
    rows, columns = [a + b for a, b in counts], [a + b for a, b in zip(*counts)]
    parts = [
        F.when(seen > 0, seen * F.ln(seen * (rows[0] + rows[1]) / (rows[i] * columns[j].cast("double")))).otherwise(0.0)
        for i, row in enumerate(counts) for j, seen in enumerate(row)]
    return 2 * sum(parts[1:], parts[0])


def distinctive_words(reviews: DataFrame, cleaned: DataFrame, k: int = 20) -> DataFrame:
    """Per neighbourhood the ``k`` words whose share of its reviews stands out most against all other reviews.

    A listing named under several neighbourhoods counts for the first by name. Reviews of
    unplaced listings only count as elsewhere. Counts per neighbourhood and word are made before anything is joined,
    so the size of the tables depends on the vocabulary, not on the reviews.
    """
    place = "neighbourhood_cleansed"
    places = cleaned.groupBy(F.col("id").alias("listing_id")).agg(F.min(place).alias(place))
    placed = reviews.select("listing_id", "comments").join(places, "listing_id", "left")
    here = placed.groupBy(place).agg(F.count(F.lit(1)).alias("reviews"))
    words = placed.select(place, F.explode(review_words("comments")).alias("word")).groupBy(place, "word").agg(F.count(F.lit(1)).alias("n_reviews"))
    everywhere = words.groupBy("word").agg(F.sum("n_reviews").alias("everywhere"))
    total = here.agg(F.sum("reviews")).scalar()
    both = words.join(everywhere, "word").join(here, place)  # the join on the neighbourhood leaves out unplaced reviews
    n, other_with, others = F.col("n_reviews"), F.col("everywhere") - F.col("n_reviews"), total - F.col("reviews")
    share, elsewhere = n / F.col("reviews"), F.coalesce(F.try_divide(other_with, others), F.lit(0.0))
    scored = both.select(
        place, "word", "n_reviews", share.alias("share"), elsewhere.alias("share_elsewhere"),
        log_likelihood([[n, F.col("reviews") - n], [other_with, others - other_with]]).alias("log_likelihood"))
    best = Window.partitionBy(place).orderBy(F.desc("log_likelihood"), "word")
    return scored.where("share > share_elsewhere").withColumn("_rank", F.row_number().over(best)).where(F.col("_rank") <= k).drop("_rank")
