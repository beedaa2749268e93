"""Parallel sequence packing, run in rounds over a table of ids and lengths.

Initially, the tokens left after a document's last full sequence form one unfinished sequence. Each
round selects some of these as *seeds*. A seed searches for neighbours of its first document among
the first documents of the other sequences, and a neighbour claimed by several seeds is assigned to
the one that ranks it highest. Each seed then appends its matches, best first, until it is full. Any
overflow is split off to start a new sequence, and matches that there is no room for stay unused.
"""

import itertools
import logging
import math
from collections.abc import Callable
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadoff.llm.frames import BROADCAST_VALUES, releasing_shuffles, settle
from leadoff.operators.ordering import (
    NumberedRows,
    number_within_groups,
    with_running_totals,
)
from leadoff.sources.tables import save_table
from leadoff.workspace import new_run_dir

log = logging.getLogger(__name__)

# Takes rows of (slot, number, is_seed), the index size in bytes of all rows and of the seeds, and
# a multiplier for how deep the seeds search in their rankings.
# Returns each claimed `neighbour`, its `is_seed` flag, its assigned `seed` and its `score`.
type Search = Callable[[DataFrame, int, int, int], DataFrame]

# Target number of sequences per seed. More seeds would mostly compete for the same neighbours.
SEQUENCES_PER_SEED = 5
# A round has stalled if its seeds appended fewer neighbours than this on average.
STALL_THRESHOLD = 0.5
# The search depth is multiplied by this factor after each stalled round.
WIDENING_FACTOR = 4
# Most rounds have few sequences left. Up to this count, their ids and lengths are not worth a shuffle.
FEW_SEQUENCES = 10_000
# The search is given the remaining documents each time the sequence count drops by this factor.
NARROWING = 8


def fill_sequences(
    documents: NumberedRows,
    search: Search,
    length: int,
    left_over: float = 0.0,
    prune_search: Callable[[DataFrame], None] = lambda slots: None,
) -> DataFrame:
    """Pack documents into sequences, returning pieces: slot, start, length, offset and sequence_id.

    Each document has a unique `slot`, a tie-breaking `number`, a `content` hash, an index size in
    `bytes` and a count of `tokens`. Among sequences that start with the same text, only one, the
    leader, takes part in a round's search. Once most sequences are such duplicates, the leader's
    matches are extended to the others.

    Rounds continue until no unfinished sequence has a neighbour among the others. Those sequences
    are then concatenated and re-split, so that at most one stays short. They get odd ids, and all
    others get even ids. Set `left_over` to stop early once that fraction of the texts remains.

    Seeds are sampled from the shortest texts, which are rarely another text's best neighbour and
    would otherwise remain until the end. Once a round stalls, as can happen with many low-quality
    texts, seeds are sampled from all texts.

    `prune_search` is called periodically with the `slot` of every document a later search may use.
    """
    remainder_expr = f"tokens - tokens % {length} AS start, tokens % {length} AS length"
    pieces_expr = f"array(struct(0L AS offset, slot, number, content, bytes, {remainder_expr})) AS pieces"
    unfinished = documents.rows.selectExpr(
        f"tokens % {length} AS size", pieces_expr
    ).filter("size > 0")
    finished = [_single_document_sequences(documents, length)]
    n_initial_leaders = 0
    stall_cutoff = math.inf
    run_dir = new_run_dir(unfinished.sparkSession)
    n_stalls = 0
    n_at_last_search = None
    n_unfinished = n_at_last_prune = documents.size
    for round_number in itertools.count():
        if is_small := n_unfinished <= FEW_SEQUENCES:
            unfinished = unfinished.coalesce(1)
        # Save as a table, since a checkpoint would propagate a size estimate that squares every round.
        leaders = _materialize(
            _select_leaders(unfinished, round_number),
            f"{run_dir}/{round_number}",
            is_small,
        )
        max_seed_class, n_leaders, n_unfinished, n_seeds, *index_bytes = _plan_seeds(
            leaders
        )
        n_stalls += n_unfinished > stall_cutoff
        if n_stalls:
            leaders = leaders.withColumn(
                "class", F.expr(f"hash(number, {round_number}) & 63")
            )
            max_seed_class, _, _, n_seeds, *index_bytes = _plan_seeds(leaders)
        log.info(
            "round %d: %d unfinished sequences, %d seeds",
            round_number,
            n_unfinished,
            n_seeds,
        )
        n_initial_leaders = n_initial_leaders or n_leaders
        if n_leaders <= max(1, left_over * n_initial_leaders):
            break
        if (
            NARROWING * n_unfinished <= n_at_last_prune
            and n_at_last_prune > FEW_SEQUENCES // NARROWING
        ):
            prune_search(unfinished.select(F.explode("pieces.slot").alias("slot")))
            n_at_last_prune = n_unfinished
        if n_unfinished == n_at_last_search:
            # The last search merged nothing, so check whether any sequence still has a neighbour.
            all_as_seeds = _assign_roles(leaders, n_leaders, "true")
            n_at_last_search = None
            if search(all_as_seeds, index_bytes[0], index_bytes[0], 1).isEmpty():
                break
        stall_cutoff = n_unfinished - STALL_THRESHOLD * n_seeds
        if not n_seeds:
            continue
        roles = _assign_roles(
            leaders, n_leaders, f"drawn = 1 AND class <= {max_seed_class}"
        )
        claims = search(roles, *index_bytes, min(WIDENING_FACTOR**n_stalls, n_leaders))
        matches = _resolve_claims(claims.repartition(1) if is_small else claims)
        if n_unfinished > 2 * n_leaders:
            matches = _extend_matches_to_duplicates(
                matches, unfinished, f"{run_dir}/{round_number}-copies", is_small
            )
        matches = F.broadcast(matches) if is_small else matches
        merged = settle(_append_matches(unfinished, matches, length))
        n_at_last_search = n_unfinished
        finished.append(_full_sequence_pieces(merged, documents.size, length))
        unfinished = _get_remainders(merged, length)
    return reduce(DataFrame.unionByName, [*finished, _end_to_end(unfinished, length)])


def _materialize(df: DataFrame, path: str, is_small: bool) -> DataFrame:
    with releasing_shuffles(df.sparkSession):
        saved = save_table(df, path)
    return saved.coalesce(1) if is_small else saved


def _select_leaders(unfinished: DataFrame, round_number: int) -> DataFrame:
    """Select the lowest-numbered document per starting text, with a size class and sampling flag."""
    by_content = unfinished.select(F.inline(F.slice("pieces", 1, 1))).groupBy("content")
    leader_cols = [
        F.min_by(name, "number").alias(name) for name in ("slot", "number", "bytes")
    ]
    return by_content.agg(F.count("*").alias("copies"), *leader_cols).selectExpr(
        "*",
        "int(8 * log2(bytes)) AS class",
        f"xxhash64(number, {round_number}) & 1 AS drawn",
    )


def _plan_seeds(leaders: DataFrame) -> list[int]:
    """Return the highest seed class, the leader, sequence and seed counts, and both index sizes."""
    metrics = "1", "copies", "drawn", "bytes", "bytes * drawn"
    class_sums = leaders.groupBy("class").agg(
        *[F.expr(f"sum({metric})") for metric in metrics]
    )
    classes, *totals = np.array(
        [(0,) * (1 + len(metrics)), *sorted(class_sums.collect())]
    ).T
    n_leaders, n_sequences, n_sampled, total_bytes, sampled_bytes = np.cumsum(
        totals, axis=1
    )
    cutoff = np.searchsorted(n_sampled[:-1], n_leaders[-1] / SEQUENCES_PER_SEED)
    stats = (
        n_leaders[-1],
        n_sequences[-1],
        n_sampled[cutoff],
        total_bytes[-1],
        sampled_bytes[cutoff],
    )
    return [int(value) for value in (classes[cutoff], *stats)]


def _assign_roles(leaders: DataFrame, n_leaders: int, is_seed: str) -> DataFrame:
    roles = leaders.selectExpr("slot", "number", f"{is_seed} AS is_seed")
    return (
        F.broadcast(roles)
        if n_leaders * len(roles.columns) <= BROADCAST_VALUES
        else roles
    )


def _resolve_claims(claims: DataFrame) -> DataFrame:
    """Return the assigned `seed` and `score` for each matched `number`.

    A seed stays assigned to itself, unless it and a lower-numbered seed have claimed each other.
    """
    pair_window = Window.partitionBy(
        F.least("seed", "neighbour"), F.greatest("seed", "neighbour")
    )
    flagged = claims.withColumn("is_mutual", F.count("*").over(pair_window) == 2)
    accepted = flagged.filter("NOT is_seed OR is_mutual AND seed < neighbour")
    return accepted.selectExpr("neighbour AS number", "seed", "score")


def _extend_matches_to_duplicates(
    matches: DataFrame, unfinished: DataFrame, path: str, is_small: bool
) -> DataFrame:
    """For each matched pair of texts, match the nth duplicate of one to the nth of the other."""
    first_pieces = unfinished.selectExpr(
        "pieces[0].content AS content", "pieces[0].number AS own"
    )
    if is_small:
        content_window = Window.partitionBy("content").orderBy("own")
        window_cols = {
            "copy": F.row_number().over(content_window),
            "leader": F.first("own").over(content_window),
        }
        numbered = first_pieces.withColumns(window_cols)
    else:
        leaders = first_pieces.groupBy("content").agg(F.min("own").alias("leader"))
        numbered = number_within_groups(
            first_pieces, ["content"], ["own"], "copy"
        ).join(leaders, "content")
    # A saved table has accurate size statistics. A checkpoint's estimate would be squared in every
    # join and carried into the next round, until the number itself no longer fits in memory.
    duplicates = _materialize(numbered, path, is_small)
    neighbours = duplicates.selectExpr("leader AS number", "copy", "own AS own_number")
    seeds = duplicates.selectExpr("leader AS seed", "copy", "own AS own_seed")
    if is_small:
        neighbours = F.broadcast(neighbours)
        seeds = F.broadcast(seeds)
    extended = matches.join(neighbours, "number").join(seeds, ["seed", "copy"])
    return extended.selectExpr("own_number AS number", "own_seed AS seed", "score")


def _append_matches(
    unfinished: DataFrame, matches: DataFrame, length: int
) -> DataFrame:
    """Append each seed's matches to its sequence in descending score order until it is full."""
    number, seed = F.col("number"), F.col("seed")
    with_matches = unfinished.selectExpr("*", "pieces[0].number AS number").join(
        matches, "number", "left"
    )
    seed_window = Window.partitionBy("seed").orderBy(
        seed != number, F.desc("score"), number
    )
    offset = F.sum("size").over(seed_window) - F.col("size")
    is_appended = F.first(seed == number).over(seed_window) & (offset < length)
    assigned = with_matches.withColumn("seed", F.coalesce(seed, number)).withColumns(
        {
            "goes_to": F.when(is_appended, seed).otherwise(number),
            "at": offset * is_appended.cast("int"),
        }
    )
    pieces = F.sort_array(F.flatten(F.collect_list(_shift_offsets(F.col("at"))))).alias(
        "pieces"
    )
    merged = assigned.groupBy("seed", "goes_to").agg(
        F.sum("size").alias("size"), pieces
    )
    return merged.select("size", "pieces")


def _single_document_sequences(documents: NumberedRows, length: int) -> DataFrame:
    """Return the sequences that are filled entirely by a single document."""
    start_expr = f"explode(sequence(0L, tokens - {length}, {length})) AS start"
    pieces = documents.rows.filter(f"tokens >= {length}").selectExpr(
        "slot", "number", start_expr, f"{length}L AS length", "0L AS offset"
    )
    sequence_id = _sequence_id(F.struct("number", "start"), documents.size, length)
    return pieces.select("*", sequence_id).drop("number")


def _full_sequence_pieces(
    merged: DataFrame, n_documents: int, length: int
) -> DataFrame:
    sequence_id = _sequence_id(F.col("pieces")[0], n_documents, length)
    full_sequences = merged.filter(f"size >= {length}")
    pieces = full_sequences.select(sequence_id, F.inline("pieces")).filter(
        f"offset < {length}"
    )
    clipped_length = F.least("length", length - F.col("offset")).alias("length")
    return pieces.select("slot", "start", clipped_length, "offset", "sequence_id")


def _get_remainders(merged: DataFrame, length: int) -> DataFrame:
    """Return the overflow of each full sequence, along with all sequences that are not yet full."""

    def clip_piece(piece: Column) -> Column:
        consumed = F.greatest(-piece["offset"], F.lit(0))
        deltas = {"offset": consumed, "start": consumed, "length": -consumed}
        return reduce(
            lambda acc, field: acc.withField(field, piece[field] + deltas[field]),
            deltas,
            piece,
        )

    shifted = _shift_offsets(F.when(F.col("size") >= length, -length).otherwise(0))
    remaining_pieces = F.filter(
        shifted, lambda piece: piece["offset"] + piece["length"] > 0
    )
    remainders = merged.withColumn("pieces", F.transform(remaining_pieces, clip_piece))
    return remainders.withColumn("size", F.col("size") % length).filter("size > 0")


def _end_to_end(unfinished: DataFrame, length: int) -> DataFrame:
    """Concatenate the sequences and re-split them, in a random order that spreads out duplicates."""
    pieces = unfinished.selectExpr(
        "xxhash64(pieces[0].number) AS draw", "inline(pieces)"
    )
    stream = with_running_totals(
        pieces, [], ["draw", "offset"], {"stop": F.col("length")}
    )
    part_expr = f"explode(sequence((stop - length) div {length}, (stop - 1) div {length})) AS part"
    start_expr = f"greatest(stop - length, part * {length})"
    return stream.selectExpr("*", part_expr).selectExpr(
        "slot",
        f"start + {start_expr} - (stop - length) AS start",
        f"least(stop, (part + 1) * {length}) - {start_expr} AS length",
        f"{start_expr} % {length} AS offset",
        "2 * part + 1 AS sequence_id",
    )


def _shift_offsets(delta: Column) -> Column:
    return F.transform(
        "pieces", lambda piece: piece.withField("offset", piece["offset"] + delta)
    )


def _sequence_id(first_piece: Column, n_documents: int, length: int) -> Column:
    """Build an id that is unique because each `length`-token chunk starts at most one sequence."""
    chunk_index = F.floor(first_piece["start"] / length)
    return (2 * (chunk_index * n_documents + first_piece["number"])).alias(
        "sequence_id"
    )
