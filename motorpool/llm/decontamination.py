"""Detect benchmark contamination in a corpus, including copies with changed numbers, names or units.

Documents and benchmark items are both represented as literal tokens and as templates, and the
sliding windows (n-grams) of each representation are joined on their hash. A template match only
counts if its slots are substituted consistently: entities that are the same in the item must be
the same in the document, and distinct entities must stay distinct.

To avoid a many-to-many join explosion on widely shared passages, documents with the same matching
windows are grouped into an *excerpt*, and items with the same common windows into a *family*. An
excerpt is only joined to an individual item if they share a rare window.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motorpool.llm import templates
from motorpool.llm.templates import fillers, classify_tokens, with_template, with_tokens
from motorpool.llm.text import identity, pack_documents, text_or_empty
from motorpool.llm.workspace import workspace
from motorpool.operators.joins import join_summary, union_by_name, skew_safe_semi_join
from motorpool.scratch import materialize, measure

# Values of the `reading` column: literal tokens, the template, and single-token paragraphs.
_LITERAL, _TEMPLATE, _LONE = range(3)

# Maximum number of 64-bit words in the Bloom filter. Caps the broadcast size for any benchmark.
_BLOOM_FILTER_WORDS = 1 << 21
# A window is common if it occurs in more than this many items.
_RARE_WINDOW_THRESHOLD = 4

# Shorter templates, or ones with fewer fixed words (e.g. "what is NUMBER"), would match any text.
_MIN_TEMPLATE_LENGTH = 5
_MIN_WORDING = 2
# Approximate number of characters equivalent to one word in scripts written without spaces.
_LETTERS_PER_WORD = 3


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching documents against benchmark items. All sizes are in tokens.

    Attributes:
        window: Length of the windows to join on. A shorter item forms a single window.
        min_matched: Minimum number of an item's tokens that must match. Shorter items must match
            in full.
        vocabulary: Maximum size of the benchmark vocabulary sent to tasks. Rarer words become
            slots on both sides, like names, so the limit does not cause missed items.
    """

    window: int = 8
    min_matched: int = 13
    vocabulary: int = 100_000


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Check each row of ``docs`` for items from ``benchmark`` (``item_id``, ``text``).

    Returns one row per input row with ``doc_id, contaminated, n_items``, plus the best match's
    ``item_id``, ``matched_tokens``, ``reparameterised`` flag and length (``item_tokens``). The best
    match has the most matched tokens, with ties broken by lowest id. Matching ignores case,
    whitespace and punctuation.

    Every item is searched for. A single-word item must appear as its own paragraph, and an item
    with almost no fixed words must match verbatim. Windows that are mostly slots only count if the
    item's entire template matches. If many items share a template and a document has no rare
    window from any of them, the first item is reported as a reparameterised match.

    Texts are never truncated, and null or empty texts on either side match nothing. Items are
    deduplicated by text. Rows with null or duplicate ids are each evaluated on their own text.
    Extra columns are ignored.
    """
    return (
        docs.select(identity())
        .join(_match_benchmark_items(docs, benchmark, config), "identity", "left")
        .selectExpr(
            "identity.doc_id",
            "n_items IS NOT NULL AS contaminated",
            "coalesce(n_items, 0) AS n_items",
            "best.item_id",
            "coalesce(best.matched_tokens, 0) AS matched_tokens",
            "coalesce(best.reparameterised, false) AS reparameterised",
            "best.n_tokens AS item_tokens",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows of ``docs`` that :func:`find_contamination` flags, preserving all columns."""
    contaminated = _match_benchmark_items(docs, benchmark, config)
    return (
        pack_documents(docs)
        .join(contaminated.select("identity"), "identity", "left_anti")
        .select("row.*")
    )


def _match_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return the ``identity``, ``n_items`` and ``best`` match of each contaminated document."""
    with workspace(docs.sparkSession) as retain:
        distinct_items = benchmark.groupBy("text").agg(
            F.min("item_id").alias("item_id")
        )
        items = materialize(with_tokens(distinct_items, text_or_empty()))
        vocabulary = templates.build_vocabulary(items, config.vocabulary)
        # The collected set is small: at most `config.window` distinct lengths per representation.
        wanted, window_specs = measure(
            _build_item_windows(items, vocabulary, config),
            F.collect_set(F.array("reading", "length")),
        )
        candidate_windows = _bloom_filter_windows(
            docs, wanted, vocabulary, sorted(window_specs)
        )
        candidate_docs = materialize(
            _build_excerpts(skew_safe_semi_join(candidate_windows, wanted, ["key"]))
        )
        excerpts = candidate_docs.dropDuplicates(["excerpt"]).selectExpr(
            "excerpt", "inline(windows)"
        )
        matches = _judge(
            _match_excerpts(
                materialize(excerpts), materialize(_assign_families(wanted))
            )
        )

        ranking_sql = "struct(-matched_tokens, item_id, matched_tokens, reparameterised, n_tokens)"
        excerpt_summary = (
            matches.groupBy("excerpt", "family")
            .agg(
                F.expr("coalesce(max(n_members), count(*)) AS n"),
                F.expr(f"min({ranking_sql}) AS best"),
            )
            .groupBy("excerpt")
            .agg(F.sum("n").alias("n_items"), F.min("best").alias("best"))
        )
        return retain(
            join_summary(candidate_docs, excerpt_summary, "excerpt").drop(
                "excerpt", "windows"
            )
        )


def _hash_windows(rows: DataFrame) -> DataFrame:
    """Explode each row into windows of its ``reading`` and ``length``, each with a hash ``key``.

    Template windows also get the columns needed to extract their slot values.
    """
    sequence_sql = f"CASE reading WHEN {_LITERAL} THEN hashes WHEN {_TEMPLATE} THEN template ELSE lone END"
    offsets_sql = f"IF(size({sequence_sql}) >= length, sequence(0, size({sequence_sql}) - length), NULL)"
    template_exprs = {
        "codes": "slice(template, at + 1, length)",
        "cuts": "slice(starts, at + 1, length + 1)",
        "words": "slice(tokens, starts[at] + 1, starts[at + length] - starts[at])",
    }
    return rows.withColumn("at", F.explode(F.expr(offsets_sql))).selectExpr(
        "*",
        f"xxhash64(reading, slice({sequence_sql}, at + 1, length)) AS key",
        *(
            f"IF(reading = {_TEMPLATE}, {sql}, NULL) AS {name}"
            for name, sql in template_exprs.items()
        ),
    )


def _build_item_windows(
    items: DataFrame, vocabulary: Sequence[int], config: MatchConfig
) -> DataFrame:
    """Build the windows for each ``form`` of an item: its literal tokens and one or two templates.

    A window spans the item's tokens from ``first`` to ``last``. ``asked`` holds its slot values
    with words encoded as indices, so items that differ only in names get the same encoding.
    """
    n_letters_sql = f"size(filter(tokens, token -> token RLIKE r'^[{templates.UNSPACED_SCRIPT_RANGES}]'))"
    min_tokens_sql = f"{config.min_matched} * (1 + {_LETTERS_PER_WORD - 1} * {n_letters_sql} / size(tokens))"
    item_sql = f"""struct(item_id, size(tokens) AS n_tokens, xxhash64(text) AS tag,
        least(int({min_tokens_sql}), size(tokens)) AS needed)"""
    case_variants = F.array_distinct(
        F.array(
            classify_tokens(vocabulary), classify_tokens(vocabulary, capitals=False)
        )
    )
    representation_sql = (
        f"CASE WHEN form > 0 THEN {_TEMPLATE} WHEN size(tokens) > 1 THEN {_LITERAL}"
    )
    slot_words_sql = f"filter(tokens, (token, at) -> kinds[at] IN ({templates.NAME}, {templates.UNIT}))"

    def count_fixed_words(codes_col: str) -> str:
        return f"size(filter({codes_col}, code -> code > {templates.UNIT}))"

    forms = items.where("size(tokens) > 0").select(
        F.expr(item_sql).alias("item"),
        *("tokens", "hashes", F.col("hashes").alias("lone")),
        F.posexplode(F.array_prepend(case_variants, F.col("hashes"))).alias(
            "form", "kinds"
        ),
    )
    is_selective_sql = f"size(template) >= {_MIN_TEMPLATE_LENGTH} AND {count_fixed_words('template')} >= {_MIN_WORDING}"
    forms = materialize(with_template(forms)).where(f"form = 0 OR {is_selective_sql}")
    forms = forms.selectExpr(
        "*",
        f"{representation_sql} ELSE {_LONE} END AS reading",
        f"least(size(template), {config.window}) AS length",
        f"array_distinct(transform({slot_words_sql}, word -> rtrim('S', upper(word)))) AS roles",
    )
    # Template windows with no slots duplicate literal ones; those with only slots match any table.
    windows = _hash_windows(forms).where(
        f"form = 0 OR {count_fixed_words('codes')} BETWEEN 1 AND length - 1"
    )
    return windows.withColumn("fillers", fillers()).selectExpr(
        *("key", "reading", "length", "item", "form", "at AS item_at"),
        "starts[at] AS first",
        "starts[at + length] - 1 AS last",
        f"form > 0 AND 2 * {count_fixed_words('codes')} < length AS mostly_slots",
        "transform(fillers, slot -> transform(slot, word -> array_position(roles, word))) AS asked",
        "count(*) OVER (PARTITION BY item, form) AS n_windows",
    )


def _assign_families(wanted: DataFrame) -> DataFrame:
    """Flag ``common`` windows and group items with the same ``typical`` windows into a ``family``.

    A common window is typical unless it is one of several instantiations of a template window.
    This keeps items generated from one template together, even if their slot values have low
    cardinality. A family's first item is its representative, and the only one with ``n_members``
    (the family size) set.
    """
    item_counts = wanted.groupBy("key").agg(F.count_distinct("item").alias("n_holders"))
    template_span = F.expr(
        "IF(form > 0 AND NOT mostly_slots, struct(last, n_holders), NULL)"
    )
    is_instantiation_sql = (
        "form = 0 AND around.last >= last AND around.n_holders > n_holders"
    )
    flagged = materialize(
        join_summary(wanted, item_counts, "key")
        .withColumn(
            "around",
            F.max(template_span).over(Window.partitionBy("item").orderBy("first")),
        )
        .withColumn("common", F.col("n_holders") > _RARE_WINDOW_THRESHOLD)
        .withColumn(
            "typical", F.expr(f"common AND ({is_instantiation_sql}) IS NOT TRUE")
        )
        .drop("around")
    )
    by_item_form = Window.partitionBy("item", "form")
    base_offset = F.min("first").over(Window.partitionBy("item"))
    signature = F.xxhash64(
        *("key", "form", "item.needed", F.to_json("asked")),
        *(F.col("first") - base_offset, F.col("last") - base_offset),
        F.col("item_at") - F.min("item_at").over(by_item_form),
        (F.col("form") > 0) & (F.count("*").over(by_item_form) == F.col("n_windows")),
    )
    signatures = flagged.where("typical").select("item", signature.alias("traits"))
    members = materialize(
        signatures.groupBy("item").agg(F.bit_xor("traits").alias("family"))
    )
    representatives = members.groupBy("family").agg(
        F.expr("min(item) item"), F.expr("count(*) n_members")
    )
    return flagged.join(members, "item", "left").join(
        representatives.drop("family"), "item", "left"
    )


def _bloom_filter_windows(
    docs: DataFrame,
    wanted: DataFrame,
    vocabulary: Sequence[int],
    window_specs: list[list[int]],
) -> DataFrame:
    """Prefilter document windows with a Bloom filter of ``wanted`` keys to reduce shuffle size."""
    word_index = F.expr(f"(key >> 18) & {_BLOOM_FILTER_WORDS - 1} AS word")
    bloom_filter = wanted.groupBy(word_index).agg(
        F.bit_or(_bloom_filter_mask()).alias("bits")
    )
    standalone_hashes = (
        templates.standalone_token_hashes(text_or_empty())
        if [_LONE, 1] in window_specs
        else F.lit(None)
    )
    specs_sql = ", ".join(
        f"struct{tuple(spec)}" for spec in window_specs or [[_LONE, 1]]
    )
    texts = with_tokens(docs.select(identity(), "text"), text_or_empty())
    texts = with_template(
        texts.withColumns(
            {"kinds": classify_tokens(vocabulary), "lone": standalone_hashes}
        )
    )
    return materialize(
        _hash_windows(
            texts.selectExpr("*", f"inline(array({specs_sql})) AS (reading, length)")
        )
        .withColumn("word", word_index)
        .join(F.broadcast(bloom_filter), "word")
        .where(F.col("bits").bitwiseAND(_bloom_filter_mask()) == _bloom_filter_mask())
        .select("identity", "reading", "at", "key", "codes", "cuts", "words")
    )


def _bloom_filter_mask() -> Column:
    return F.expr(
        " | ".join(f"shiftleft(1L, int((key >> {shift}) & 63))" for shift in (0, 6, 12))
    )


def _build_excerpts(hits: DataFrame) -> DataFrame:
    """Collect each document's matching ``windows`` and hash them into an ``excerpt`` digest.

    Offsets are relative to the first match in each representation. The size of the collected array
    is bounded by the document length.
    """
    window = F.struct("reading", "at", "key", fillers().alias("found"))
    base_offsets_sql = f"""transform(sequence(0, {_LONE}),
        reading -> array_min(filter(windows, w -> w.reading = reading).at))"""
    relative_windows_sql = "transform(windows, w -> struct(w.at - origins[w.reading] AS at, w.key, w.found))"
    return (
        hits.groupBy("identity")
        .agg(F.sort_array(F.collect_set(window)).alias("windows"))
        .withColumn("origins", F.expr(f"explode(array({base_offsets_sql}))"))
        .select("identity", F.expr(relative_windows_sql).alias("windows"))
        .withColumn("excerpt", F.expr("unhex(sha2(to_json(windows), 256))"))
    )


def _match_excerpts(excerpts: DataFrame, wanted: DataFrame) -> DataFrame:
    """Join excerpt windows to families, and to individual items that share a rare window."""
    common_windows = wanted.where("common")
    rare_matches = materialize(excerpts.join(wanted.where("NOT common"), "key"))
    candidate_pairs = rare_matches.select("excerpt", "item").distinct()
    item_matches = union_by_name(
        [
            rare_matches,
            candidate_pairs.join(common_windows, "item").join(
                excerpts, ["excerpt", "key"]
            ),
        ]
    )
    family_matches = excerpts.join(
        common_windows.where("typical AND n_members IS NOT NULL"), "key"
    )
    return union_by_name([item_matches.drop("n_members"), family_matches])


def _judge(hits: DataFrame) -> DataFrame:
    """Validate each alignment's slots and keep excerpt-item pairs with enough matched tokens.

    Slots with equal values in the item must share a word in the document; equality is not required
    because a name may absorb the words before it. For slots with unrelated values in the item,
    neither document value may be a subset of the other. Numbers are unconstrained, since two may be
    equal by chance. Every collected set is bounded by the item length.
    """
    group_cols = ["excerpt", "item", "family", "n_members"]
    windows = hits.selectExpr(
        "*", "at - item_at AS shift", "sequence(first, last) AS places"
    )
    alignments = windows.groupBy(*group_cols, "form", "shift").agg(
        _collect_array_union("places").alias("places"),
        _collect_array_union("IF(mostly_slots, NULL, places)").alias("worded"),
        _collect_array_union("arrays_zip(asked, found)").alias("slots"),
        F.expr("count(*) = max(n_windows) AS whole"),
    )
    is_consistent_sql = """forall(slots, one -> forall(slots, other -> IF(
        one.asked = other.asked,
        arrays_overlap(one.found, other.found),
        arrays_overlap(one.asked, other.asked)
            OR size(array_except(one.found, other.found)) > 0)))"""
    matched_positions_sql = (
        f"CASE WHEN {is_consistent_sql} THEN IF(whole, places, worded) END"
    )
    return (
        alignments.groupBy(*group_cols)
        .agg(
            F.size(_collect_array_union(matched_positions_sql)).alias("matched_tokens"),
            F.size(_collect_array_union("IF(form = 0, places, NULL)")).alias(
                "copied_tokens"
            ),
        )
        .where("matched_tokens >= item.needed")
        .selectExpr("*", "item.*", "copied_tokens < matched_tokens AS reparameterised")
    )


def _collect_array_union(array_sql: str) -> Column:
    return F.expr(f"array_distinct(flatten(collect_set({array_sql})))")
