"""Match drug cases by content.

Pairs are scored as in probabilistic record linkage (Fellegi and Sunter, 1969): each agreement on
patient, dates, drugs and reactions adds its log-likelihood ratio of match versus non-match. A pair
matches if it shares a drug and a reaction, has no conflicting fields, and scores higher than the
best unrelated case is likely to.

A drug's known side effects are weak evidence, so a reaction is weighted by its rarity among cases
with that drug. Each shared drug therefore gives its own score, and the pair takes the maximum.

Candidates are generated by blocking on (drug, reaction). The larger the block, the more a pair must
also agree on age and event date to reach the threshold, so large blocks are sub-blocked on the
required fields. A block's full set of pairs is never stored or shuffled: the join computes an upper
bound on each pair's score and keeps only the few that could match. This pruning loses no matches.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilake.operators.joins import large, salted_join
from vigilake.operators.rows import union_all
from vigilake.session import (
    cached,
    materialize,
    materialize_concurrently,
    short_lived_shuffles,
)

# Reactions are correlated (syndromes), so each additional shared one decays by this factor.
_EXTRA_REACTION_WEIGHT = 0.5
# Pseudocount added to a drug's case count. Without it, all reactions of a rare drug look typical.
_PRIOR_CASES = 50

# Target number of (case, drug, reaction) rows per pass, so only one pass is on disk at a time.
# Each pass scans all cases, so the number of passes is capped; beyond the cap, passes get larger.
_PASS_FINDINGS = 4_000_000
_MAX_PASSES = 16
# Pairs are filtered as they are generated, so a task can handle far more than in other joins.
_SLICE_ROWS = 10_000
# Broadcast the weights of up to this many blocks to avoid shuffling the exploded cases.
_MAX_BROADCAST_BLOCKS = 500_000

# Number of 64-bit words in an array's bitmap sketch. Each element sets one bit.
_SKETCH_WORDS = 2
_LIST_COLUMNS = ("drugs", "reactions")
_SKETCH_COLUMNS = [
    f"{column}_{word}" for column in _LIST_COLUMNS for word in range(_SKETCH_WORDS)
]
_DETAIL_COLUMNS = [
    "content",
    "sex",
    "age",
    "country",
    "country_weight",
    "event_day",
    "received",
]
_DETAIL_COLUMNS += [f"n_{column}" for column in _LIST_COLUMNS]


@dataclass(frozen=True)
class AgreementWeights:
    """Weights for exact and near matches. A difference greater than `within` is a conflict."""

    same: float
    near: float
    within: int


@dataclass(frozen=True)
class MatchWeights:
    """Scoring weights for a pair of cases, on a natural log scale. Null values contribute zero.

    Attributes:
        age: Agreement weights for age in years.
        event_day: Agreement weights for the event date.
        sex: Weight for matching sex.
        receipt: Weight for the same receipt date. It decreases by 1 for every `receipt_days` apart.
        receipt_days: Typical number of days between duplicate reports.
        late_receipt: Minimum receipt weight, for reports received far apart.
        other_role: Penalty for a shared drug unless it is a primary suspect in both cases.
        drug_list: Weight for two long, identical drug lists.
    """

    age: AgreementWeights = AgreementWeights(same=4.2, near=-2, within=2)
    event_day: AgreementWeights = AgreementWeights(same=4.8, near=-3, within=14)
    sex: float = 0.8
    receipt: float = 2
    receipt_days: float = 14
    late_receipt: float = -6
    other_role: float = 6
    drug_list: float = 0


def match_cases(
    cases: DataFrame,
    weights: MatchWeights = MatchWeights(),
    min_odds: float = 5,
    block_cases: int = 1024,
    sought: str = "true",
) -> DataFrame:
    """Pair each `caseid` with every probable duplicate that has a lower id, as `duplicate_of`.

    `cases` has `caseid`, `sex`, `age`, `country`, the day numbers `event_day` and `received`, and
    the sorted sets `suspects`, `drugs` and `reactions`. Each result row has the pair's `score`,
    the best-scoring `drug`, `shared_drugs` and `shared_reactions`. The score is at least
    ln(`min_odds` * number of distinct cases).

    Exact duplicates (identical except for id) are represented by the lowest id, and the rest are
    paired only with it. Blocks larger than `block_cases` are sub-blocked; results are unaffected.

    Only rows whose `caseid` satisfies the SQL predicate `sought` are returned. Other cases still
    contribute to the weights and can appear as `duplicate_of`, but are not compared with each other.
    """
    with short_lived_shuffles(cases.sparkSession):
        content_hash = F.xxhash64(F.to_json(F.struct(*cases.drop("caseid").columns)))
        cases = materialize(cases.withColumn("content", content_hash), "case_contents")
        representative = F.min_by(F.struct(*cases.columns), "caseid").alias("first")
        deduped = cases.groupBy("content").agg(
            representative, F.count("*").alias("copies")
        )
        deduped = materialize(
            _with_sketches(deduped.select("first.*", "copies")), "distinct_cases"
        )
        count_exprs = (
            "greatest(count(*), 1)",
            "zeroifnull(sum(bigint(n_drugs) * n_reactions))",
        )
        num_cases, num_entries = deduped.selectExpr(*count_exprs).first()
        threshold = math.log(min_odds * num_cases)
        country_weights, blocks = _compute_frequency_weights(deduped, num_cases)
        deduped = deduped.join(country_weights, "country", "left")
        deduped = deduped.selectExpr("*", f"({sought}) IS TRUE AS is_sought")

        # Score a representative against itself to decide whether its exact duplicates match.
        pairs = [
            deduped.filter("copies > 1").selectExpr(
                "content a_content", "content b_content"
            )
        ]
        num_passes = min(math.ceil(num_entries / _PASS_FINDINGS), _MAX_PASSES)
        for pass_index in range(num_passes):
            entries = _entries(
                deduped, blocks, f"pmod(block, {num_passes}) = {pass_index}"
            )
            pairs.append(
                _generate_candidate_pairs(entries, weights, threshold, block_cases)
            )
        scored = _score(union_all(pairs).distinct(), deduped, blocks, weights)
        matches = materialize(
            scored.filter(F.col("evidence.score") >= threshold), "matches"
        )
    is_self_match = F.col("representative") == F.col("duplicate_of")
    exact_matches = cases.join(matches.filter(is_self_match), "content").filter(
        "caseid != duplicate_of"
    )
    columns = ("duplicate_of", "evidence.*", "shared_drugs", "shared_reactions")
    fuzzy_matches = matches.filter(~is_self_match).select("representative", *columns)
    return exact_matches.select("caseid", *columns).union(fuzzy_matches).filter(sought)


def _with_sketches(cases: DataFrame) -> DataFrame:
    """Add each array's size and bitmap sketch, which replace it during candidate generation."""
    exprs = [f"array_size({column}) AS n_{column}" for column in _LIST_COLUMNS]
    for word in range(_SKETCH_WORDS):
        bit_mask = f"if(pmod(hash(x) >> 6, {_SKETCH_WORDS}) = {word}, shiftleft(1L, hash(x) & 63), 0L)"
        exprs += [
            f"aggregate({c}, 0L, (bits, x) -> bits | {bit_mask}) AS {c}_{word}"
            for c in _LIST_COLUMNS
        ]
    return cases.selectExpr("*", *exprs)


def _max_overlap_sql(items: str) -> str:
    """Return SQL for an upper bound on array overlap. Each unshared sketch bit rules out one item."""

    def side_bound_sql(side: str, other: str) -> str:
        unshared_bits = (
            f"bit_count({side}_{items}_{w} & ~{other}_{items}_{w})"
            for w in range(_SKETCH_WORDS)
        )
        return " - ".join([f"{side}_n_{items}", *unshared_bits])

    return f"least({side_bound_sql('a', 'b')}, {side_bound_sql('b', 'a')})"


def _explode_drug_reactions(
    df: DataFrame, drugs: str = "drugs", reactions: str = "reactions"
) -> DataFrame:
    """Explode each row into one row per combination of `drug` and reaction (`item`)."""
    return df.withColumn("drug", F.explode(drugs)).withColumn(
        "item", F.explode(reactions)
    )


def _compute_frequency_weights(
    cases: DataFrame, num_cases: int
) -> tuple[DataFrame, DataFrame]:
    """Return per-country weights, and per-block sizes and weights."""

    def count_occurrences(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(*df.columns).agg(F.count("*").alias(name))

    countries, drugs, reactions, blocks = materialize_concurrently(
        countries=count_occurrences(cases.select("country"), "in_country"),
        drugs=count_occurrences(
            cases.selectExpr("explode(drugs) AS drug"), "with_drug"
        ),
        reactions=count_occurrences(
            cases.selectExpr("explode(reactions) AS item"), "with_reaction"
        ),
        blocks=count_occurrences(
            _explode_drug_reactions(cases).select("drug", "item"), "with_both"
        ),
    )
    blocks = materialize(
        blocks.join(drugs, "drug").join(reactions, "item"), "block_counts"
    )
    rarity = f"""least({num_cases} / with_reaction,
        (with_drug + {_PRIOR_CASES}) / greatest(with_both - 1, 1))"""
    weight_exprs = (
        f"ln({num_cases} / with_drug) AS drug_weight",
        f"ln({rarity}) AS weight",
    )
    countries = countries.selectExpr(
        "country", f"ln({num_cases} / in_country) AS country_weight"
    )
    return countries, blocks.selectExpr("*", *weight_exprs)


def _entries(cases: DataFrame, blocks: DataFrame, block_filter: str) -> DataFrame:
    """Return one row, without arrays, per case in each multi-case `block` matching `block_filter`."""
    block_key = "xxhash64(drug, item) AS block"
    is_suspect = "array_contains(suspects, drug) AS is_suspect"
    entries = _explode_drug_reactions(cases).selectExpr(
        block_key, is_suspect, "is_sought", *_DETAIL_COLUMNS, *_SKETCH_COLUMNS
    )
    shared_blocks = blocks.filter("with_both > 1").selectExpr(
        block_key, "with_both", "drug_weight", "weight"
    )
    shared_blocks = shared_blocks.filter(block_filter)
    join_hint = F.broadcast if shared_blocks.count() <= _MAX_BROADCAST_BLOCKS else large
    return entries.filter(block_filter).join(join_hint(shared_blocks), "block")


def _generate_candidate_pairs(
    entries: DataFrame, weights: MatchWeights, threshold: float, block_cases: int
) -> DataFrame:
    """Materialize and return the content hashes of pairs that could reach `threshold` in a block.

    A pair only needs to be found in the block of its best drug and rarest shared reaction, where
    no other shared reaction has a higher weight. A case's score against itself is then an upper
    bound, so it is assigned only to sub-blocks whose agreement weights lift it to the threshold.
    """

    def sub_blocks_sql(column: str, agreement: AgreementWeights) -> str:
        choices = [("'any'", 0), (f"string(a_{column})", agreement.same)]
        if agreement.near > 0:
            # Assign each value to two overlapping buckets so that near matches always share one.
            buckets = (
                f"'near ' || floor(a_{column} / {agreement.within} + {offset})"
                for offset in (0, 1)
            )
            choices += [(bucket, agreement.near) for bucket in buckets]
        split = ", ".join(
            f"({name} AS name, {gain}D AS gain)" for name, gain in choices
        )
        unsplit = f"('any' AS name, nvl2(a_{column}, {agreement.same}D, 0) AS gain)"
        sub_blocks = (
            f"if(a_with_both > {block_cases}, array({split}), array({unsplit}))"
        )
        return f"explode({sub_blocks}) AS {column}"

    def upper_bound_sql(other: str, drugs: str, reactions: str) -> str:
        both_suspect = f"a_is_suspect AND {other}_is_suspect"
        decay_sum = f"(1 - pow({_EXTRA_REACTION_WEIGHT}D, {reactions})) / {1 - _EXTRA_REACTION_WEIGHT}D"
        drug_score = _drug_score_sql(weights, "a_drug_weight", both_suspect)
        return _content_score_sql(
            weights, other, drug_score, f"a_weight * {decay_sum}", drugs, reactions
        )

    # Allow for floating-point error, as the bound and the score are summed in different orders.
    meets_threshold = f">= {threshold - 1e-9}D"
    comparison_columns = ["is_suspect", "is_sought", *_DETAIL_COLUMNS, *_SKETCH_COLUMNS]
    members = (
        _prefix_columns(entries, "a")
        .selectExpr(
            "*", f"{upper_bound_sql('a', 'a_n_drugs', 'a_n_reactions')} AS ceiling"
        )
        .selectExpr("*", sub_blocks_sql("age", weights.age))
        .selectExpr("*", sub_blocks_sql("event_day", weights.event_day))
        .filter("age.name IS NOT NULL AND event_day.name IS NOT NULL")
        .filter(f"ceiling + age.gain + event_day.gain {meets_threshold}")
        .selectExpr(
            "xxhash64(a_block, age.name, event_day.name) AS part",
            *(
                f"a_{column} AS {column}"
                for column in ["drug_weight", "weight", *comparison_columns]
            ),
        )
    )
    max_score = f"{upper_bound_sql('b', *map(_max_overlap_sql, _LIST_COLUMNS))} + {_time_score_sql(weights)}"
    with cached(members):
        a, b = (
            _prefix_columns(members, side).withColumnRenamed(f"{side}_part", "part")
            for side in "ab"
        )
        pairs = salted_join(
            a, b.filter("b_is_sought"), ["part"], slice_rows=_SLICE_ROWS
        )
        is_canonical_order = "(a_content < b_content OR NOT a_is_sought)"
        pairs = pairs.filter(
            f"{is_canonical_order} AND {_no_conflict_sql(weights)} AND {max_score} {meets_threshold}"
        )
        return materialize(
            pairs.select("a_content", "b_content").distinct(), "candidates"
        )


def _score(
    pairs: DataFrame, cases: DataFrame, blocks: DataFrame, weights: MatchWeights
) -> DataFrame:
    """Return each pair's best score and drug as `evidence`, with the lower id as `duplicate_of`."""
    pair_key = ["a_content", "b_content"]
    sides = [
        cases.selectExpr(f"content AS {side}_content", f"struct(*) {side}")
        for side in "ab"
    ]
    pair_details = materialize(
        pairs.join(large(sides[0]), "a_content")
        .join(large(sides[1]), "b_content")
        .filter("a.caseid != b.caseid OR a_content = b_content")
        .selectExpr(
            "if(a.caseid < b.caseid, a, b) AS a", "if(a.caseid < b.caseid, b, a) AS b"
        )
        .selectExpr(
            *(
                f"{side}.{c} AS {side}_{c}"
                for side in "ab"
                for c in ["caseid", *_DETAIL_COLUMNS]
            ),
            "array_intersect(a.suspects, b.suspects) AS shared_suspects",
            *(
                f"sort_array(array_intersect(a.{c}, b.{c})) AS shared_{c}"
                for c in _LIST_COLUMNS
            ),
        ),
        "compared_cases",
    )
    drug_score = _drug_score_sql(weights, "drug_weight", "both_suspect")
    reaction_score = f"""aggregate(sort_array(collect_list(weight)), 0D,
        (rest, rarer) -> rarer + {_EXTRA_REACTION_WEIGHT}D * rest)"""
    scores_by_drug = (
        _explode_drug_reactions(pair_details, "shared_drugs", "shared_reactions")
        .selectExpr(
            *pair_key,
            "drug",
            "item",
            "array_contains(shared_suspects, drug) AS both_suspect",
        )
        .join(large(blocks), ["drug", "item"])
        .groupBy(*pair_key, "drug", F.expr(f"{drug_score} AS of_drug"))
        .agg(F.expr(f"{reaction_score} AS of_reactions"))
        .groupBy(*pair_key)
        .agg(F.expr("collect_list(struct(drug, of_drug, of_reactions)) AS by_drug"))
    )
    score_inputs = (
        "x.of_drug",
        "x.of_reactions",
        "size(shared_drugs)",
        "size(shared_reactions)",
    )
    score = f"{_content_score_sql(weights, 'b', *score_inputs)} + {_time_score_sql(weights)}"
    return pair_details.join(large(scores_by_drug), pair_key).selectExpr(
        "b_content AS content",
        "b_caseid AS representative",
        "a_caseid AS duplicate_of",
        f"array_max(transform(by_drug, x -> struct({score} AS score, x.drug AS drug))) AS evidence",
        "shared_drugs",
        "shared_reactions",
    )


def _prefix_columns(df: DataFrame, name: str) -> DataFrame:
    return df.toDF(*(f"{name}_{column}" for column in df.columns))


def _weights_by_distance_sql(weights: MatchWeights) -> dict[str, AgreementWeights]:
    agreements = {"age": weights.age, "event_day": weights.event_day}
    return {
        f"abs(double(a_{name}) - b_{name})": agreement
        for name, agreement in agreements.items()
    }


def _no_conflict_sql(weights: MatchWeights) -> str:
    """Return a SQL predicate that is true when cases `a` and `b` have no conflicting fields."""
    conflicts = [
        f"{distance} > {agreement.within}"
        for distance, agreement in _weights_by_distance_sql(weights).items()
    ]
    return f"({' OR '.join([*conflicts, 'a_sex != b_sex', 'a_country != b_country'])}) IS NOT TRUE"


def _time_score_sql(weights: MatchWeights) -> str:
    """Return SQL that scores cases `a` and `b` on age and event date."""
    return " + ".join(
        f"if({distance} = 0, {agreement.same}D, if({distance} > 0, {agreement.near}D, 0))"
        for distance, agreement in _weights_by_distance_sql(weights).items()
    )


def _drug_score_sql(weights: MatchWeights, weight: str, both_suspect: str) -> str:
    return f"{weight} - if({both_suspect}, 0, {weights.other_role}D)"


def _content_score_sql(
    weights: MatchWeights,
    other: str,
    drug_score: str,
    reaction_score: str,
    drugs: str,
    reactions: str,
) -> str:
    """Return SQL that scores case `a` against `other`, excluding age and event date.

    `drugs` and `reactions` are SQL for the overlap sizes. Overlap counts for less in longer lists.
    """
    extra_drug_overlap = f"({drugs} - 1) / greatest(a_n_drugs, {other}_n_drugs)"
    delay = f"abs(a_received - {other}_received) / {weights.receipt_days}D"
    return f"""
        {drug_score} + {weights.drug_list}D * {extra_drug_overlap} + {reaction_score}
        + if(a_sex = {other}_sex, {weights.sex}D, 0)
        + if(a_country = {other}_country, a_country_weight, 0)
        + nvl2({delay}, greatest({weights.receipt}D - {delay}, {weights.late_receipt}D), 0)
        + ln({reactions} / a_n_reactions / {other}_n_reactions)"""
