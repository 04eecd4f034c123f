"""Remove near-duplicate lines with an exact set-similarity join, keeping the first occurrence.

Each line's words are sorted by ascending corpus frequency. Two similar lines must then share a
word in their prefixes, have similar sizes, and have enough words left after the first shared
one: the prefix, length and positional filters of Xiao et al., "Efficient Similarity Joins for Near
Duplicate Detection" (2008). A parity bitmap of each line gives another exact bound (Sandes et al.,
2020). Remaining candidates are verified on their word sets. No filter produces false negatives.

In a large corpus even a line's rarest words occur in many other lines, so the number of candidate
pairs grows quadratically. Such a word forms a composite join key with the next word in sort order,
as in Xiao et al., "Ed-Join" (2008). A word unique to one of two lines can separate only one shared
word from its successor, so similar lines also share such a pair, within a prefix at most twice as long.

A line that is too long for its bitmap is repeatedly split in two by word hash until the parts fit. If
two lines match, then so does at least one pair of their parts, so the filters run on parts instead.

A line is dropped as soon as one earlier match is found, so clusters of similar lines are never
expanded into all their pairs. The implementation uses only native Spark expressions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_join,
    array_size,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    crc32,
    explode,
    expr,
    inline,
    lit,
    min_by,
    pmod,
    posexplode,
    rank,
    replace,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tarnwell.errors import InvalidSetting
from tarnwell.llm.blocks import salted_lookup_join, pack, unpack
from tarnwell.operators.skew import HotKeys, find_hot_derived_keys, prune_to_keys
from tarnwell.session import get_shuffle_partitions
from tarnwell.sources.scratch import materialize

# Size of the hash-indexed word frequency table. Every task receives a copy.
_NUM_COUNTERS = 1 << 16
# A word's token is its counter's frequency level followed by this many more hash bits. The filters
# treat words with the same token as equal, which can cause false positives but not false negatives.
_TOKEN_HASH_BITS = 23
_LEVELS_PER_DOUBLING, _TOP_LEVEL = 8, 254
# A join key is a token followed by this many bits for a size class or the next token.
_KEY_TAIL_BITS = 16

# A 128-bit bitmap stays selective for sets of up to about this many words.
_BITMAP_WORDS = 160
# Spark interprets higher-order functions, so a bitmap's first words are unrolled in chunks for codegen.
_SPELLED_WORDS, _SPELLED_RUN = 96, 16

# Narrower size classes mean fewer comparisons, but replicate each line across more classes.
_SIZE_CLASS_RATIO = 1.6

# Above this many keys per word, the join runs in batches to bound disk usage.
_KEYS_PER_WORD = 0.3

# Initial comparisons per line (after the earliest line in its queue), and the growth factor per pass.
_FIRST_PARTNERS, _PARTNER_GROWTH = 4, 12
# Run all remaining comparisons in one pass once there are at most this many per queued line.
_FINAL_COMPARISONS = 24
# Long queues are split into tiles of about this many lines per side.
_TILE_LINES = 256
# Size in longs of the second, wide bitmap that is built only when extra passes are needed.
_WIDE_BITMAP_LONGS = 16

# Identifies and orders a line in the corpus. The text hash distinguishes rows that share an id.
_LINE_ID_COLUMNS = ("doc_id", "version", "line_no")
_SIGNATURE_COLUMNS = ("size", "low_bits", "high_bits")


def remove_similar_lines(
    documents: DataFrame, threshold_percent: int = 80, rare_below: int = 2048
) -> DataFrame:
    """Remove lines that match an earlier line anywhere in the corpus.

    Texts are split on line feeds, and each line is treated as a set of words delimited by spaces, tabs
    and carriage returns. Two lines match if their Jaccard similarity is at least the threshold.
    Earlier means a smaller ``doc_id``, or a lower line number in the same text; the earlier line may
    itself be removed. Adds the columns ``n_lines`` and ``removed_lines`` (zero-based line numbers).
    Words counted fewer than ``rare_below`` times use single-word join keys; this does not affect results.

    Lines without words are kept. A null text stays null and has no lines. Rows with a null id cannot
    be ordered, so they are left unchanged and never matched against. Rows with the same id and text
    count as one document and get the same result; other ties are broken by a hash of the text.
    """
    if not 0 < threshold_percent <= 100:
        raise InvalidSetting("the threshold is a percentage above 0")
    jaccard = _JaccardBounds(threshold_percent, rare_below)
    packed = pack(documents).withColumn("version", F.hash("text"))
    texts = packed.filter(col("doc_id").isNotNull()).select("doc_id", "version", "text")

    hot_hashes = find_hot_derived_keys(
        "hash", texts, lambda df: _with_hashes(_explode_lines(df))
    )
    lines = _stored(
        _build_line_signatures(
            _explode_lines(texts), _build_frequency_table(texts), jaccard, hot_hashes
        ),
        "lines",
    )
    exact_duplicates = lines.filter("is_copy").select(*_LINE_ID_COLUMNS)
    candidates = _stored(
        _find_candidates(lines.filter("NOT is_copy"), jaccard), "suspect-lines"
    )

    marked = _with_line_removals(
        packed,
        exact_duplicates.union(
            _find_verified_duplicates(candidates, texts, jaccard).select("place.*")
        ),
    )
    deduped_text = array_join(
        transform("staying", lambda line_no: col("lines")[line_no]), "\n"
    )
    result = marked.select(
        "doc_id",
        when(col("removed_lines").isNull(), col("text"))
        .otherwise(deduped_text)
        .alias("text"),
        "others",
        coalesce(array_size("lines"), lit(0)).cast("long").alias("n_lines"),
        sort_array(coalesce("removed_lines", array())).alias("removed_lines"),
    )
    return unpack(result, documents)


@dataclass(frozen=True)
class _JaccardBounds:
    """Integer filter bounds derived from a Jaccard threshold.

    Per-pair expressions use doubles. They represent these integers exactly and avoid Spark's
    overflow checks, which would cost more than the comparison itself.
    """

    percent: int
    rare_below: int

    @property
    def first_paired(self) -> int:
        """The smallest token keyed with its successor. Lines at most 50% similar may share no such pair."""
        level = int(_LEVELS_PER_DOUBLING * math.log2(max(self.rare_below, 1)))
        return (
            level if self.percent > 50 and level <= _TOP_LEVEL else _TOP_LEVEL + 1
        ) << _TOKEN_HASH_BITS

    def prefix_size(self, tokens: str) -> Column:
        """Return how many sorted tokens produce keys. An unshared word breaks one single key or two pair keys."""
        single_size, pair_size = (
            f"int(size({tokens}) * {n * (100 - self.percent)}L div 100 + 1)"
            for n in (1, 2)
        )
        with_sentinel = f"sort_array(array_append(slice({tokens}, 1, {single_size}), {self.first_paired}))"
        num_rare = f"int(array_position({with_sentinel}, {self.first_paired}) - 1)"
        return expr(f"greatest({single_size}, {pair_size} - {num_rare})")

    def is_enough(self, overlap: Column, total_size: Column) -> Column:
        return (
            overlap.cast("double") * (100 + self.percent)
            >= total_size.cast("double") * self.percent
        )

    def may_match(self) -> Column:
        """Check whether lines ``a`` and ``b`` pass the bitmap and length filters."""
        total_size = expr("double(a.size) + b.size")
        length_filter = self.is_enough(expr("least(a.size, b.size)"), total_size)
        return (
            self.is_enough(total_size - _bitmap_hamming_distance(), 2 * total_size)
            & length_filter
        )

    def may_match_whole(self) -> Column:
        """Check whether the full lines of ``a`` and ``b`` pass the ``wide`` bitmap filter."""
        total_size = expr("double(a.wide.size) + b.wide.size")
        bit_counts = (
            f"double(bit_count(a.wide.bits_{i} ^ b.wide.bits_{i}))"
            for i in range(_WIDE_BITMAP_LONGS)
        )
        return self.is_enough(total_size - expr(" + ".join(bit_counts)), 2 * total_size)

    def has_words_left(self) -> Column:
        """Check whether ``a`` and ``b`` pass the positional filter, assuming this is their first shared key."""
        # Each shared word before the first shared pair is followed by a word that is not shared.
        max_unpaired = "least(a.position, b.position, (a.position + b.position) div 3)"
        prior_overlap = (
            f"if(a.key < {self.first_paired << _KEY_TAIL_BITS}L, 0, {max_unpaired})"
        )
        max_overlap = expr(
            f"{prior_overlap} + least(a.size - a.position, b.size - b.position)"
        )
        return self.is_enough(max_overlap, expr("a.size + b.size"))

    def size_classes(self) -> Column:
        """Return the larger line's possible size classes for a pair that first overlaps at ``position``.

        Including them in the join key applies the length and positional filters before pairs are formed.
        """
        max_size = f"greatest(size, (size - position) * {100 + self.percent}L div {self.percent} - size)"
        first, last = (
            f"int(ln({size}) / ln({_SIZE_CLASS_RATIO}))" for size in ("size", max_size)
        )
        return expr(f"sequence({first}, {last})")


def _bitmap_hamming_distance() -> Column:
    """Count the differing bits in the bitmaps of ``a`` and ``b``, a lower bound on their unshared words."""
    return expr(
        "double(bit_count(a.low_bits ^ b.low_bits)) + bit_count(a.high_bits ^ b.high_bits)"
    )


def _stored(df: DataFrame, purpose: str) -> DataFrame:
    # Hashes and bitmaps have high cardinality, so Parquet would build dictionaries only to discard them.
    return materialize(df, purpose, {"parquet.enable.dictionary": "false"})


def _explode_lines(texts: DataFrame) -> DataFrame:
    return texts.select(
        "doc_id", "version", posexplode(split("text", "\n")).alias("line_no", "line")
    )


def _with_hashes(lines: DataFrame) -> DataFrame:
    return lines.withColumns({"hash": xxhash64("line"), "crc": crc32("line")})


def _with_lines(df: DataFrame) -> DataFrame:
    # Use a generator: the optimizer would inline a projection into the functions that index it.
    return df.withColumn("lines", explode(array(split("text", "\n"))))


def _with_line_removals(df: DataFrame, line_ids: DataFrame) -> DataFrame:
    """Add ``lines`` and the line numbers to drop (``removed_lines``, null if none) and keep (``staying``)."""
    removals = line_ids.groupBy("doc_id", "version").agg(
        collect_set("line_no").alias("removed_lines")
    )
    all_line_nos = sequence(lit(0), F.size("lines") - 1)
    marked = _with_lines(df.join(removals, ["doc_id", "version"], "left"))
    return marked.withColumn(
        "staying", coalesce(array_except(all_line_nos, "removed_lines"), all_line_nos)
    )


def _split_words(line: Column) -> Column:
    """Split a line into words, keeping empty strings. A one-character delimiter is much faster than a regex."""
    normalized = replace(replace(line, lit("\t"), lit(" ")), lit("\r"), lit(" "))
    return split(
        when(line.contains("\t") | line.contains("\r"), normalized).otherwise(line), " "
    )


def _word_set(line_col: str) -> Column:
    return array_except(_split_words(col(line_col)), array(lit("")))


def _build_frequency_table(texts: DataFrame) -> Column:
    """Build an array of log-scaled word counts, one per counter, shifted into a token's high bits."""
    words = _explode_lines(texts).select(
        explode(_split_words(col("line"))).alias("word")
    )
    observed = words.groupBy(
        xxhash64("word").bitwiseAND(_NUM_COUNTERS - 1).alias("counter")
    ).count()
    # Add one to every counter so that unused counters also get an entry.
    pseudocounts = texts.sparkSession.range(
        0, _NUM_COUNTERS, numPartitions=1
    ).withColumn("count", lit(1))
    counts = (
        observed.union(pseudocounts)
        .groupBy("counter")
        .agg(F.sum("count").alias("count"))
    )
    level = f"least(floor({_LEVELS_PER_DOUBLING} * log2(count)), {_TOP_LEVEL})"
    entries = f"sort_array(collect_list(counter * 256 + {level}))"
    table = f"transform({entries}, entry -> shiftleft(int(entry & 255), {_TOKEN_HASH_BITS})) AS levels"
    return _stored(counts.selectExpr(table), "word-rarity").scalar()


def _build_line_signatures(
    lines: DataFrame,
    frequency_table: Column,
    jaccard: _JaccardBounds,
    hot_hashes: HotKeys | None = None,
) -> DataFrame:
    """Return one compact row per non-empty line part with its line id, size, bitmap and prefix.

    The prefix holds the ``n_keys`` tokens that produce join keys, plus the next token. Exact duplicates
    of an earlier line (``is_copy``) skip the join and have a null prefix. Lines in ``hot_hashes`` are
    salted across tasks, and the first line for each salt is left for the join to deduplicate.
    """
    hashes = (
        "array_except(transform(words, word -> xxhash64(word)), array(xxhash64('')))"
    )
    level = f"coalesce(get(rarity, int(word & {_NUM_COUNTERS - 1})), 0)"
    tokens = f"transform(hashes, word -> {level} | int(shiftrightunsigned(word, {64 - _TOKEN_HASH_BITS})))"
    passthrough_cols = (*_LINE_ID_COLUMNS, "hash", "crc")
    tokenized = (
        _with_hashes(lines)
        .withColumn("words", _split_words(col("line")))
        .selectExpr(*passthrough_cols, f"{hashes} AS hashes")
        # The hashes are referenced twice, so they stay in a separate compiled projection. Add the table
        # after that projection: as one of its columns, the whole table would be copied into every row.
        .withColumns({"n_words": F.size("hashes"), "rarity": frequency_table})
        .selectExpr(*passthrough_cols, "n_words", f"sort_array({tokens}) AS tokens")
    )
    parts = tokenized.withColumn("part", explode(_parts(jaccard))).filter(
        "size(part) > 0"
    )
    # A token's low six bits give the shift amount, and the seventh selects the half of the bitmap.
    signatures = parts.withColumn("n_keys", jaccard.prefix_size("part")).select(
        *(*passthrough_cols, "n_keys"),
        F.size("part").alias("size"),
        _parity_bitmap("shiftleft(1L, {token})").alias("both_halves"),
        _parity_bitmap("shiftleft(bigint(getbit({token}, 6)), {token})").alias(
            "high_bits"
        ),
        expr("slice(array_append(part, 0), 1, n_keys + 1) AS prefix"),
    )
    salt = pmod(
        xxhash64(*_LINE_ID_COLUMNS), lit(get_shuffle_partitions(lines.sparkSession))
    )
    window = Window.partitionBy(
        "hash", "crc", *([hot_hashes.slice(salt)] if hot_hashes else [])
    ).orderBy(*_LINE_ID_COLUMNS)
    return signatures.withColumn("is_copy", rank().over(window) > 1).selectExpr(
        *(
            *_LINE_ID_COLUMNS,
            "is_copy",
            "n_keys",
            "size",
            "both_halves ^ high_bits AS low_bits",
            "high_bits",
        ),
        "if(is_copy, NULL, prefix) AS prefix",
        # These ids are materialized before anything references them, so task retries are safe.
        "monotonically_increasing_id() AS number",
    )


def _parity_bitmap(bit_template: str) -> Column:
    """XOR the SQL expression ``bit_template`` over each ``{token}`` in ``part``."""
    tail = f"slice(part, {_SPELLED_WORDS + 1}, size(part))"
    chunks = {
        _SPELLED_WORDS: f"aggregate({tail}, 0L, (bits, token) -> bits ^ {bit_template.format(token='token')})"
    }
    for start in range(0, _SPELLED_WORDS, _SPELLED_RUN):
        bits = (
            bit_template.format(token=f"get(part, {i})")
            for i in range(start, start + _SPELLED_RUN)
        )
        chunks[start] = " ^ ".join(f"coalesce({bit}, 0L)" for bit in bits)
    return expr(
        " ^ ".join(
            f"if(size(part) > {start}, {chunk}, 0L)" for start, chunk in chunks.items()
        )
    )


def _parts(jaccard: _JaccardBounds) -> Column:
    """Hash-partition ``tokens`` at every split depth needed by this line or any longer possible match."""
    min_depth, max_depth = (
        f"int(ceil(log2(greatest({size} / {_BITMAP_WORDS}, 1))))"
        for size in ("n_words", f"(n_words * 100L div {jaccard.percent})")
    )
    halves = ", ".join(
        f"filter(set, token -> getbit(token, bit) = {bit_value})"
        for bit_value in (0, 1)
    )
    split_fn = f"(sets, bit) -> flatten(transform(sets, set -> array({halves})))"
    parts_at_depth = f"if(depth = 0, array(tokens), aggregate(sequence(7, 6 + depth), array(tokens), {split_fn}))"
    parts = f"flatten(transform(sequence({min_depth}, {max_depth}), depth -> {parts_at_depth}))"
    return expr(
        f"if(n_words <= {_BITMAP_WORDS * jaccard.percent // 100}, array(tokens), {parts})"
    )


def _build_postings(lines: DataFrame, jaccard: _JaccardBounds) -> DataFrame:
    """Emit one row per line and prefix ``key``: a rare word with a size class, or a pair of frequent words."""
    tokens = lines.select(
        "*", posexplode(F.slice("prefix", 1, col("n_keys"))).alias("position", "token")
    )
    successor = expr(f"array(prefix[position + 1] & {(1 << _KEY_TAIL_BITS) - 1})")
    tails = when(col("token") < jaccard.first_paired, jaccard.size_classes()).otherwise(
        successor
    )
    # Spark can radix sort a single integer key, but not a two-column key.
    key = f"shiftleft(bigint(token), {_KEY_TAIL_BITS}) | tail AS key"
    # Keep the stored column order so that both sides of the self-join reuse the same shuffle.
    return tokens.withColumn("tail", explode(tails)).selectExpr(
        *_SIGNATURE_COLUMNS, "number", "position", key
    )


def _find_candidates(lines: DataFrame, jaccard: _JaccardBounds) -> DataFrame:
    """Return lines that pass the filters against any other line, grouped into one ``queue`` per key.

    Most lines are filtered out. The semi-join stops at the first hit, and keys left with the same
    lines share a queue. Hot keys with too many lines for one task skip this filter and go straight
    to verification, which distributes them across tasks.
    """
    postings = _build_postings(lines, jaccard)
    hot_keys = find_hot_derived_keys(
        "key", lines, lambda df: _build_postings(df, jaccard)
    )
    cold_postings = postings.filter(~hot_keys.matches) if hot_keys else postings
    pair_filter = (
        jaccard.may_match() & expr("a.number != b.number") & jaccard.has_words_left()
    )
    num_batches = (
        lines.agg(ceil(F.sum("n_keys") / F.sum("size") / _KEYS_PER_WORD)).first()[0]
        or 1
    )
    members_hash = bit_xor(xxhash64("number")).over(Window.partitionBy("key"))

    def filter_batch(batch_id: int) -> DataFrame:
        batch = cold_postings.filter(
            pmod(xxhash64("key"), lit(num_batches)) == batch_id
        )
        filtered = batch.alias("a").join(
            batch.alias("b"), expr("a.key = b.key") & pair_filter, "left_semi"
        )
        return _stored(
            filtered.select(members_hash.alias("queue"), "number").distinct(),
            "screened-lines",
        )

    hot_postings = (
        [postings.filter(hot_keys.matches).select("key", "number")] if hot_keys else []
    )
    candidates = reduce(
        DataFrame.union, [*map(filter_batch, range(num_batches)), *hot_postings]
    )
    signatures = prune_to_keys(lines, candidates, "number").select(
        "number", struct(*_LINE_ID_COLUMNS).alias("place"), *_SIGNATURE_COLUMNS
    )
    return candidates.join(signatures, "number").drop("number").distinct()


def _find_verified_duplicates(
    candidates: DataFrame, texts: DataFrame, jaccard: _JaccardBounds
) -> DataFrame:
    """Return the line id (``place``) of each candidate with a verified earlier match.

    Lines are first compared with the earliest line in their queue, then assigned a pseudorandom order.
    Each pass compares the undecided lines with the next, larger range of the queue, and verifies
    the closest candidate for each. In a cluster of similar lines nearly all are decided early, so a
    pass is roughly linear in cluster size. Once few comparisons remain, the undecided lines are
    verified against all their remaining candidates.

    A line just below the threshold for a large cluster stays undecided, and a fixed fraction of the
    cluster passes its short bitmap filter. Passes also compare wide bitmaps, which reject nearly all of those.
    """
    signature = struct("place", *_SIGNATURE_COLUMNS)
    heads = candidates.groupBy("queue").agg(
        count("*").alias("length"), F.min(signature).alias("b")
    )
    queue_position = expr("pmod(xxhash64(place), length)")
    queues = salted_lookup_join(candidates, heads, "queue").withColumns(
        {"a": signature, "turn": queue_position}
    )
    is_later = expr("b.place < a.place")
    pair_filter = jaccard.may_match()
    queued = queues.select(
        *(
            "queue",
            "a.*",
            "length",
            "turn",
            is_later.alias("is_later"),
            _bitmap_hamming_distance().alias("distance"),
        ),
        when(is_later & pair_filter, col("b.place")).alias("earlier"),
    )
    queued = _stored(queued, "line-queues")
    lines = _stored(_lookup_lines(queued, texts), "suspect-texts")

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        pair_texts = pairs.join(lines, "place").join(
            lines.toDF("earlier", "earlier_line"), "earlier"
        )
        word_sets = struct(
            _word_set("line").alias("own"), _word_set("earlier_line").alias("other")
        )
        overlap = F.size(array_intersect("own", "other"))
        tokenized = pair_texts.select("place", inline(array(word_sets)))
        similar = tokenized.filter(
            jaccard.is_enough(overlap, F.size("own") + F.size("other"))
        )
        return _stored(similar.select("place"), "matched-lines")

    pairs = queued.filter("earlier IS NOT NULL").select("place", "earlier", "distance")
    undecided, final_pass_limit = (
        queued.filter("is_later"),
        queued.count() * _FINAL_COMPARISONS,
    )
    pair_dfs = []
    match_dfs = []
    start = 0
    end = _FIRST_PARTNERS
    while True:
        match_dfs.append(
            verify_pairs(
                pairs.groupBy("place").agg(
                    min_by("earlier", "distance").alias("earlier")
                )
            )
        )
        unmatched = undecided.filter(col("length") > start).join(
            match_dfs[-1], "place", "left_anti"
        )
        undecided = _stored(unmatched, "undecided-lines")
        max_length, remaining_comparisons = undecided.agg(
            F.max("length"), F.sum(col("length") - start)
        ).first()
        if remaining_comparisons is None or remaining_comparisons <= final_pass_limit:
            break
        if start == 0:
            wide_bitmaps = _stored(_build_wide_bitmaps(lines), "wide-bitmaps")
            queued, undecided = (
                _stored(df.join(wide_bitmaps, "place"), "widened")
                for df in (queued, undecided)
            )
        pairs = _stored(
            _meetings(undecided, queued, start, end, jaccard).distinct(), "line-pairs"
        )
        pair_dfs.append(pairs)
        start, end = end, end * _PARTNER_GROWTH

    duplicates = reduce(DataFrame.union, match_dfs)
    pending_dfs = (
        [reduce(DataFrame.union, pair_dfs).join(duplicates, "place", "left_anti")]
        if pair_dfs
        else []
    )
    if remaining_comparisons:
        pending_dfs.append(_meetings(undecided, queued, start, max_length, jaccard))
    return (
        duplicates.union(verify_pairs(reduce(DataFrame.union, pending_dfs).distinct()))
        if pending_dfs
        else duplicates
    )


def _meetings(
    undecided: DataFrame,
    queued: DataFrame,
    start: int,
    end: int,
    jaccard: _JaccardBounds,
) -> DataFrame:
    """Pair undecided lines with earlier lines that pass the filters and have a ``turn`` in ``[start, end)``.

    The larger the range, the fewer tiles each of its lines is replicated to, so the total number
    of replicated rows stays close to the queue length.
    """
    signature_cols = _SIGNATURE_COLUMNS
    pair_filter = jaccard.may_match() & expr("b.place < a.place")
    if "wide" in queued.columns:
        signature_cols = (*signature_cols, "wide")
        pair_filter = pair_filter & jaccard.may_match_whole()
    signature = f"struct(place, {', '.join(signature_cols)})"
    num_bands = f"((length - 1) div {max(end, _TILE_LINES)} + 1)"
    blocks = f"sequence({start // _TILE_LINES}, (least(length, {end}) - 1) div {_TILE_LINES})"
    probes = undecided.selectExpr(
        "queue",
        f"turn % {num_bands} band",
        f"explode({blocks}) block",
        f"{signature} a",
    )
    candidates = queued.filter(col("turn").between(start, end - 1)).selectExpr(
        "queue",
        f"explode(sequence(0, {num_bands} - 1)) band",
        f"turn div {_TILE_LINES} block",
        f"{signature} b",
    )
    pairs = probes.join(candidates, ["queue", "band", "block"]).filter(pair_filter)
    return pairs.select(
        "a.place",
        col("b.place").alias("earlier"),
        _bitmap_hamming_distance().alias("distance"),
    )


def _build_wide_bitmaps(lines: DataFrame) -> DataFrame:
    """Compute each full line's size and parity bitmap, using a different hash function than the tokens."""
    words = lines.select("place", explode(_word_set("line")).alias("word"))
    bits = words.selectExpr(
        "place", f"pmod(hash(word), {64 * _WIDE_BITMAP_LONGS}) AS bit"
    )
    longs = (
        f"bit_xor(if(bit div 64 = {i}, shiftleft(1L, bit), 0)) bits_{i}"
        for i in range(_WIDE_BITMAP_LONGS)
    )
    return bits.groupBy("place").agg(
        expr(f"struct(count(*) size, {', '.join(longs)}) AS wide")
    )


def _lookup_lines(queued: DataFrame, texts: DataFrame) -> DataFrame:
    """Look up the ``line`` text for each queued line id (``place``)."""
    line_ids = queued.select("place.*")
    line_nos_by_doc = line_ids.groupBy("doc_id", "version").agg(
        collect_set("line_no").alias("picks")
    )
    pruned_texts = prune_to_keys(texts, line_ids, "doc_id")
    lines = _with_lines(
        pruned_texts.join(line_nos_by_doc, ["doc_id", "version"])
    ).selectExpr(
        "doc_id",
        "version",
        "inline(transform(picks, at -> struct(at AS line_no, lines[at] AS line)))",
    )
    return lines.distinct().select(struct(*_LINE_ID_COLUMNS).alias("place"), "line")
