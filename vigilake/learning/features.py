"""Feature vectors built from numeric features and categorical terms, such as drugs and symptoms."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilake.operators.rows import union_all
from vigilake.session import materialize

# Scale numeric features up relative to the binary terms so a ridge penalty shrinks them less.
_NUMERIC_FEATURE_SCALE = 4


def with_features(
    df: DataFrame,
    key: str,
    numeric_features: Mapping[str, Column],
    terms: Mapping[str, DataFrame],
    num_buckets: int = 1 << 20,
) -> DataFrame:
    """Add a sparse vector column `features` to `df`, which must have one row per `key`.

    The vector has one dimension for each of the `numeric_features`, with nulls filled as 0, and
    one for log1p of the row's term count for each kind of `terms` (DataFrames of `key` and `term`).
    The terms are hashed once into `num_buckets`, and each bucket used by any row adds a dimension.
    """
    hashed_terms = union_all(
        term_df.filter("term IS NOT NULL").selectExpr(
            key,
            f"'{kind}' AS kind",
            f"string(pmod(hash('{kind}', lower(trim(term))), {num_buckets})) AS slot",
        )
        for kind, term_df in terms.items()
    )
    buckets_by_key = hashed_terms.groupBy(key).agg(
        *(
            F.expr(f"collect_set(if(kind = '{kind}', slot, NULL)) AS _{kind}")
            for kind in terms
        )
    )
    bucket_arrays = [F.coalesce(f"_{kind}", F.array()) for kind in terms]
    scaled_features = {
        f"_measure_{index}": F.zeroifnull(value.cast("double")) * _NUMERIC_FEATURE_SCALE
        for index, value in enumerate(
            [*numeric_features.values(), *map(F.log1p, map(F.size, bucket_arrays))]
        )
    }
    prepared = df.join(buckets_by_key, key, "left").withColumns(
        {**scaled_features, "_terms": F.concat(*bucket_arrays)}
    )
    prepared = materialize(
        prepared.select(*df.columns, *scaled_features, "_terms"), "features"
    )
    # A placeholder term keeps the vocabulary non-empty even if no row has any terms.
    placeholder = df.sparkSession.sql("SELECT array('spare') AS _terms")
    vectorizer = CountVectorizer(
        vocabSize=num_buckets + 1, inputCol="_terms", outputCol="_slots"
    )
    encoded = vectorizer.fit(prepared.select("_terms").union(placeholder)).transform(
        prepared
    )
    assembler = VectorAssembler(
        inputCols=[*scaled_features, "_slots"], outputCol="features"
    )
    return assembler.transform(encoded).select(*df.columns, "features")


def age_features(age_col: str) -> dict[str, Column]:
    """Return indicator and hinge features so a linear model can fit infant and old-age risk."""
    years = F.col(age_col)

    def build_hinge(knot: int) -> Column:
        return F.least(F.greatest(years - knot, F.lit(0)), F.lit(110 - knot)) / 20

    return {
        "age_unknown": years.isNull(),
        "infant": years < 2,
        "past_50": build_hinge(50),
        "past_70": build_hinge(70),
    }
