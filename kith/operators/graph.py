"""Friend recommendation over adjacency lists, one DataFrame operator per stage.

The graph is a table of friend lists ``(user_id, friends ARRAY<BIGINT>)``. Each row is one list:
its owner is a mutual friend of every two positions of the list. ``score(a, b)`` is the number of
position pairs, over all rows, that hold ``a`` and ``b``. A pair is a candidate when it scores at
least once and no row links the two users directly, in either direction. Rows are never merged:
repeated rows and several rows of one user each count.

Stages, each a public operator:

``direct_edges`` and ``friend_pairs`` generate undirected ``(user_a <= user_b)`` rows,
``tagged_connections`` unions them with tags ``-1`` and ``+1``, ``mutual_friend_counts`` and
``candidate_pairs`` aggregate them, ``mirror_candidates`` gives each user its candidates,
``top_k_candidates`` ranks them and ``recommendation_lists`` gathers the ranked ids.
``recommend_friends`` runs the whole chain.

Every operator takes optional ``by`` columns that name independent graphs in one table (for
example one graph per input file); all keys then include them.

Scale notes. Pair generation is quadratic in a list's length, so a long list is cut into blocks of
``block_size`` positions and the block pairs are spread round-robin over tasks before the pairs are
generated; no task expands a hub list alone. To be scored, pairs travel as one row per user and
block with all partners, several times smaller than the pairs, and are expanded where they are counted.
The longest lists are broadcast instead, and only their users' places travel: partners would add up to the
square of a popular account's list.
Scores and the direct-friend test are one aggregate over these rows, so one shuffle scores and excludes.
Rankings ask for pairs ``both_ways``: all of a user's candidates are then counted in one task, which also
ranks them, and no candidate is shuffled. These are at most as many as the lists that name the user have entries.
Candidates given otherwise are ranked by ``row_number`` with a limit, which Spark plans as a partial top-k
before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kith.session import shuffle_partitions, write_scratch

DEFAULT_K = 10

# Lists longer than this many positions are cut into blocks before their pairs are generated.
DEFAULT_BLOCK_SIZE = 256

# Tasks that count pairs get about this many each, so that the counts fit in memory.
PAIRS_PER_TASK = 4_000_000

# Lists from this length on are broadcast to be scored, the longest first, as far as they have this many ids together.
LONG_LIST = 1024
BROADCAST_IDS = 4_000_000

# Above this many wanted users, recommend_for_users ranks the whole graph and then filters,
# instead of broadcasting the wanted ids into the pair generation.
BROADCAST_USERS_LIMIT = 1_000_000


def _cols(by: Sequence[str]) -> list[Column]:
    return [F.col(c) for c in by]


def friend_lists(
    adjacency: DataFrame,
    user: str = "user_id",
    friends: str = "friends",
    by: Sequence[str] = (),
    dedupe: bool = False,
) -> DataFrame:
    """Normalise a graph table to ``(*by, user_id, friends)``.

    Null owners are dropped and null elements removed from lists, since neither can form a pair.
    With ``dedupe`` each list keeps one copy of each id, in first-seen order.
    """
    ids = F.filter(F.col(friends), lambda x: x.isNotNull())
    if dedupe:
        ids = F.array_distinct(ids)
    return adjacency.where(F.col(user).isNotNull() & F.col(friends).isNotNull()).select(
        *_cols(by), F.col(user).alias("user_id"), ids.alias("friends")
    )


def direct_edges(lists: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One ``(user_a, user_b)`` row per listed friend, smaller id first, repeats kept."""
    edges = lists.select(*_cols(by), "user_id", F.explode("friends").alias("_f"))
    return edges.select(
        *_cols(by),
        F.least("user_id", "_f").alias("user_a"),
        F.greatest("user_id", "_f").alias("user_b"),
    )


def _position_blocks(
    lists: DataFrame, by: Sequence[str], block_size: int, both_ways: bool = False, least: int = 2
) -> DataFrame:
    """Cut each list into block pairs ``(_left, _right)`` that together cover all its position pairs.

    A list is cut into blocks of ``block_size`` positions, giving one row per block pair
    ``bi <= bj``: the pairs within one block when ``bi = bj`` (``_right`` null), else every position
    of block ``bi`` with every position of block ``bj``. A list of at most ``block_size`` ids is one
    such row. With ``both_ways`` every two different blocks give two rows, each block being ``_left``
    in one of them. Lists of fewer than ``least`` ids give no row. Pair work is quadratic in a list's length and does not follow the input's file layout,
    so a list is spread in two steps: one row for each left block, dealt round-robin over tasks, then
    its right blocks, dealt again before any pair is made. Both are deterministic on retry because
    Spark sorts rows before a round-robin exchange.
    """
    size = F.size("friends")
    blocks = F.ceil(size / block_size).cast("int")
    length = F.ceil(size / blocks).cast("int")
    tasks = shuffle_partitions(lists.sparkSession)
    return (
        lists.select(*_cols(by), "friends")
        .where(size >= least)
        .select(*_cols(by), "friends", F.explode(F.sequence(F.lit(0), blocks - 1)).alias("_bi"))
        .repartition(tasks)
        .select(
            *_cols(by), "friends", "_bi",
            F.explode(F.sequence(F.lit(0) if both_ways else F.col("_bi"), blocks - 1)).alias("_bj"),
        )
        .select(
            *_cols(by),
            F.slice("friends", F.col("_bi") * length + 1, length).alias("_left"),
            F.when(
                F.col("_bi") != F.col("_bj"), F.slice("friends", F.col("_bj") * length + 1, length)
            ).alias("_right"),
        )
        .repartition(tasks)
    )


def friend_pairs(
    lists: DataFrame, by: Sequence[str] = (), block_size: int = DEFAULT_BLOCK_SIZE
) -> DataFrame:
    """Every two positions ``i < j`` of each list as ``(user_a, user_b)``, smaller id first.

    A list of ``d`` ids gives ``d(d-1)/2`` rows; the owner takes no part, and nothing is
    deduplicated, so a repeated id ``x`` gives ``(x, x)``.
    """
    return _pairs_from_blocks(_position_blocks(lists, by, block_size), by)


def _pairs_from_blocks(blocks: DataFrame, by: Sequence[str]) -> DataFrame:
    """Expand block rows ``(*by, _left, _right)`` into ``(user_a, user_b)`` pairs, smaller id first.

    A row with ``_right`` null gives every two positions of ``_left``; otherwise every id of
    ``_left`` with every id of ``_right``.
    """
    left = blocks.select(
        *_cols(by), F.posexplode("_left").alias("_i", "_a"), "_left", "_right"
    )
    partners = F.coalesce(F.col("_right"), F.slice("_left", F.col("_i") + 2, F.size("_left")))
    pairs = left.select(*_cols(by), "_a", F.explode(partners).alias("_b"))
    return pairs.select(
        *_cols(by), F.least("_a", "_b").alias("user_a"), F.greatest("_a", "_b").alias("user_b")
    )


def tagged_connections(
    lists: DataFrame, by: Sequence[str] = (), block_size: int = DEFAULT_BLOCK_SIZE
) -> DataFrame:
    """Bag union of second-degree pairs tagged ``1`` and direct edges tagged ``-1``."""
    second = friend_pairs(lists, by, block_size).withColumn("tag", F.lit(1))
    direct = direct_edges(lists, by).withColumn("tag", F.lit(-1))
    return second.unionByName(direct)


def mutual_friend_counts(
    lists: DataFrame, by: Sequence[str] = (), block_size: int = DEFAULT_BLOCK_SIZE
) -> DataFrame:
    """Number of position pairs holding each unordered pair, direct friends included."""
    return (
        friend_pairs(lists, by, block_size)
        .groupBy(*by, "user_a", "user_b")
        .agg(F.count(F.lit(1)).alias("mutual_friends"))
    )


def _digits(ids: Column) -> Column:
    """All ids as one array of 16-bit numbers: the lowest bits of every id, then the next, the highest last.

    Ids of one graph share most of their upper bits. Side by side, these nearly vanish when a shuffle
    compresses its rows.
    """
    def part(shift: int) -> Column:
        return F.transform(ids, lambda x: (F.shiftrightunsigned(x, shift).bitwiseAND(0xFFFF) - 0x8000).cast("smallint"))

    return F.concat(*[part(shift) for shift in (0, 16, 32, 48)])


def _id_at(digits: str, size: str, at: str) -> Column:
    """The id at place ``at`` of the ``size`` ids that ``_digits`` wrote."""
    def part(k: int) -> Column:
        return F.shiftleft(F.get(digits, F.col(at) + F.col(size) * k).cast("bigint") + 0x8000, 16 * k)

    return part(0).bitwiseOR(part(1)).bitwiseOR(part(2)).bitwiseOR(part(3))


def _partners(blocks: DataFrame, by: Sequence[str]) -> DataFrame:
    """One row for every id in block rows ``(*by, user_id, _left, _right)``, with all ids that it meets there.

    ``user_a`` is the id, ``_digits`` holds the list's owner and then the ids of a block, and ``_i`` is the place
    of ``user_a`` among these, or -1 if it comes from another block.
    """
    def side(start: Column, end: Column, own: bool) -> Column:
        return F.struct(start.alias("_from"), F.concat(F.array("user_id"), end).alias("_to"), F.lit(own).alias("_own"))

    left, right = F.sort_array("_left"), F.sort_array("_right")
    one = F.array(side(F.concat(F.array("user_id"), left), left, True))
    two = F.array(side(left, right, False), side(right, left, False))
    sides = blocks.select(*_cols(by), F.inline(F.when(F.col("_right").isNull(), one).otherwise(two)))
    written = sides.select(*_cols(by), "_from", _digits(F.col("_to")).alias("_digits"), "_own")
    return written.select(*_cols(by), F.posexplode("_from").alias("_at", "user_a"), "_digits", "_own").select(
        *_cols(by), "user_a", F.when(F.col("_own"), F.col("_at")).otherwise(-1).alias("_i"), "_digits"
    )


def _places(lists: DataFrame, by: Sequence[str]) -> DataFrame:
    """One row for every id of a list: ``user_a``, its place ``_i`` after the owner, who has 0, and the list's name."""
    ids = F.posexplode(F.concat(F.array("user_id"), "friends")).alias("_i", "user_a")
    return lists.select(*_cols(by), F.xxhash64("user_id", "friends").alias("_list"), ids)


def _list_blocks(lists: DataFrame) -> DataFrame:
    """Every different list under the name that ``_places`` gives it, in blocks of ``LONG_LIST`` ids from place ``_start`` on.

    ``_digits`` holds the owner and then the ids of the block.
    """
    named = lists.select(F.xxhash64("user_id", "friends").alias("_list"), "user_id", "friends").dropDuplicates(["_list"])
    start = F.explode(F.sequence(F.lit(1), F.size("friends"), F.lit(LONG_LIST))).alias("_start")
    ids = F.concat(F.array("user_id"), F.slice("friends", F.col("_start"), F.lit(LONG_LIST)))
    return named.select("*", start).select("_list", "_start", _digits(ids).alias("_long"))


def _score_blocks(
    blocks: DataFrame,
    by: Sequence[str],
    pairs: int,
    both_ways: bool,
    long: DataFrame | None = None,
    added: str | None = None,
) -> DataFrame:
    """Score the pairs of ``blocks``, about ``pairs`` in number; links between owners and their friends are direct.

    ``long`` holds further lists, few enough to broadcast. ``added`` is that of ``scored_pairs``.
    """
    tasks = max(shuffle_partitions(blocks.sparkSession), pairs * (1 + both_ways) // PAIRS_PER_TASK)
    kept = [*by, added] if added else by
    placed = _partners(blocks, kept)
    if long is not None:
        placed = placed.unionByName(_places(long, kept), allowMissingColumns=True)
    placed = placed.repartition(tasks, *by, "user_a")
    if long is not None:
        within = F.when(F.col("_i") >= F.col("_start"), F.col("_i") - F.col("_start") + 1).otherwise(-1)
        place = F.when(F.col("_start").isNull() | (F.col("_i") == 0), F.col("_i")).otherwise(within)
        placed = placed.join(F.broadcast(_list_blocks(long)), "_list", "left").select(
            *_cols(kept), "user_a", place.alias("_i"), F.coalesce("_digits", "_long").alias("_digits")
        )
    placed = placed.withColumn("_size", F.expr("size(_digits) div 4").cast("int"))
    met = placed.select("*", F.explode(F.sequence(F.lit(0), F.col("_size") - 1)).alias("_j")).where("_i != _j")
    met = met.select(
        *_cols(kept), "user_a", _id_at("_digits", "_size", "_j").alias("user_b"), F.expr("_i = 0 or _j = 0").alias("_direct")
    )
    if not both_ways:
        met = met.where("user_a <= user_b")
    versions = {"": F.lit(True)} | ({"_before": ~F.col(added)} if added else {})
    counts = met.groupBy(*by, "user_a", "user_b").agg(*[
        F.count(F.when(held & which, 1)).alias(f"{name}{version}")
        for version, held in versions.items() for name, which in (("_n", ~F.col("_direct")), ("_all", F.lit(True)))
    ])

    def score(version: str) -> list[Column]:
        # Two places that hold the same id meet each other twice.
        n, every = F.col(f"_n{version}"), F.col(f"_all{version}")
        n_once = F.when(F.col("user_a") == F.col("user_b"), F.shiftright(n, 1)).otherwise(n)
        return [n_once.alias(f"mutual_friends{version}"), (every > n).alias(f"direct{version}")]

    return counts.select(*_cols(by), "user_a", "user_b", *[c for version in versions for c in score(version)])


def _count_pairs(sizes: DataFrame) -> int:
    """How many pairs groups of ``n`` ids make."""
    n = F.col("n").cast("double")
    return int(sizes.agg(F.sum(n * (n - 1) / 2)).first()[0] or 0)


def _measure_lists(lists: DataFrame) -> tuple[int, int | None]:
    """How many pairs the lists make, and the length from which on they are broadcast, if any is."""
    size = F.size("friends").cast("double")
    sizes = lists.groupBy(F.floor(F.log2(size / LONG_LIST)).alias("doubled")).agg(
        F.sum(size).alias("ids"), F.sum(size * (size - 1) / 2).alias("pairs")
    ).collect()
    least, held = None, 0
    for row in sorted((r for r in sizes if r.doubled is not None and r.doubled >= 0), key=lambda r: -r.doubled):
        held += row.ids
        if held > BROADCAST_IDS:
            break
        least = LONG_LIST << row.doubled
    return int(sum(r.pairs for r in sizes)), least


def scored_pairs(
    lists: DataFrame,
    by: Sequence[str] = (),
    block_size: int = DEFAULT_BLOCK_SIZE,
    both_ways: bool = False,
    added: str | None = None,
) -> DataFrame:
    """Per pair seen in any list or edge: ``mutual_friends`` and whether it is a direct link.

    The pairs are those of ``friend_pairs`` and ``direct_edges``. One aggregate counts the first and marks the
    second, so scoring and the anti join against direct edges share one shuffle.
    With ``both_ways`` two different users give a row in either order, and all rows of a ``user_a`` are in one task.
    ``added`` names a boolean column of ``lists``. ``mutual_friends_before`` and ``direct_before`` then tell the same
    without the lists that it marks.
    """
    pairs, least = _measure_lists(lists)
    long = None
    if least is not None:
        long, lists = lists.where(F.size("friends") >= least), lists.where(F.size("friends") < least)
    kept = [*by, "user_id", added] if added else [*by, "user_id"]
    blocks = _position_blocks(lists, kept, block_size, least=1)
    return _score_blocks(blocks, by, pairs, both_ways, long, added)


def candidate_pairs(
    lists: DataFrame, by: Sequence[str] = (), block_size: int = DEFAULT_BLOCK_SIZE, both_ways: bool = False
) -> DataFrame:
    """Scored pairs that are not direct friends in either direction; ``both_ways`` as in ``scored_pairs``."""
    return (
        scored_pairs(lists, by, block_size, both_ways)
        .where(~F.col("direct"))
        .select(*by, "user_a", "user_b", "mutual_friends")
    )


def exclude_direct_friends(
    scored: DataFrame, edges: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Drop from ``scored`` every pair that occurs in ``edges``, as a left anti join.

    Use this when the scores and the edges come from different tables; on one graph table
    ``candidate_pairs`` does the same in the scoring aggregate.
    """
    keys = [*by, "user_a", "user_b"]
    return scored.join(edges.select(*keys), keys, "left_anti")


def mirror_candidates(pairs: DataFrame, by: Sequence[str] = (), both_ways: bool = False) -> DataFrame:
    """One candidate row for each of the two users of a scored pair; ``(x, x)`` gives two rows.

    ``both_ways`` tells that ``pairs`` has two different users in either order already. Their rows then stay in
    the tasks that scored them, and ranking them needs no further shuffle.
    """
    def row(user: str, candidate: str) -> Column:
        return F.struct(F.col(user).alias("user_id"), F.col(candidate).alias("candidate_id"), F.col("mutual_friends"))

    if not both_ways:
        return pairs.select(*_cols(by), F.inline(F.array(row("user_a", "user_b"), row("user_b", "user_a"))))
    copies = F.when(F.col("user_a") == F.col("user_b"), F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    return pairs.select(
        *_cols(by), F.col("user_a").alias("user_id"), F.col("user_b").alias("candidate_id"), "mutual_friends",
        F.explode(copies).alias("_copy"),
    ).drop("_copy")


def top_k_candidates(candidates: DataFrame, k: int = DEFAULT_K, by: Sequence[str] = ()) -> DataFrame:
    """Per user, the ``k`` best candidates by score descending, then id ascending, ranked 1..n."""
    order = Window.partitionBy(*by, "user_id").orderBy(
        F.col("mutual_friends").desc(), F.col("candidate_id").asc()
    )
    ranked = candidates.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select(
        *by, "user_id", "rank", "candidate_id", "mutual_friends"
    )


def recommendation_lists(top: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Each user's ranked candidate ids as one list in rank order; scores are dropped."""
    ranked = top.groupBy(*by, "user_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "candidate_id"))).alias("_ranked")
    )
    return ranked.select(
        *by, "user_id", F.transform("_ranked", lambda r: r["candidate_id"]).alias("recommendations")
    )


def _recommend_twice(scored: DataFrame, k: int, by: Sequence[str]) -> DataFrame:
    """Rank pairs that ``scored_pairs`` scored with and without added lists: ``recommendations`` and ``before``."""
    def version(name: str, suffix: str) -> Column:
        score, direct = F.col(f"mutual_friends{suffix}"), F.col(f"direct{suffix}")
        return F.struct(F.lit(name).alias("_version"), score.alias("mutual_friends"), direct.alias("_direct"))

    both = F.array(version("recommendations", ""), version("before", "_before"))
    pairs = scored.select(*_cols(by), "user_a", "user_b", F.inline(both)).where("mutual_friends > 0 and not _direct")
    versions = [*by, "_version"]
    ranked = top_k_candidates(mirror_candidates(pairs, versions, both_ways=True), k, versions)
    found = recommendation_lists(ranked, versions).groupBy(*by, "user_id")
    empty = F.array().cast("array<bigint>")
    return found.agg(*[
        F.coalesce(F.max(F.when(F.col("_version") == name, F.col("recommendations"))), empty).alias(name)
        for name in ("recommendations", "before")
    ])


def recommend_friends(
    lists: DataFrame,
    k: int = DEFAULT_K,
    by: Sequence[str] = (),
    include_empty: bool = False,
    block_size: int = DEFAULT_BLOCK_SIZE,
    added: str | None = None,
) -> DataFrame:
    """Top ``k`` non-friends per user by mutual friends: ``(*by, user_id, recommendations)``.

    Users without candidates get no row unless ``include_empty``, which adds an empty list for
    every list owner without candidates. ``added`` names a boolean column that marks lists new to the graph. The
    column ``before`` then holds what the other lists alone recommend, and either list is empty where only the
    other has ids. Both come from one scoring.
    """
    if added:
        recs = _recommend_twice(scored_pairs(lists, by, block_size, both_ways=True, added=added), k, by)
    else:
        candidates = mirror_candidates(candidate_pairs(lists, by, block_size, both_ways=True), by, both_ways=True)
        recs = recommendation_lists(top_k_candidates(candidates, k, by), by)
    if not include_empty:
        return recs
    owners = lists.select(*by, "user_id").distinct()
    empty = F.array().cast("array<bigint>")
    found = [c for c in recs.columns if c in ("recommendations", "before")]
    return owners.join(recs, [*by, "user_id"], "full").select(
        *by, "user_id", *[F.coalesce(c, empty).alias(c) for c in found]
    )


def _wanted_candidates(lists: DataFrame, wanted: DataFrame, block_size: int) -> DataFrame:
    """Candidate rows ``(user_id, candidate_id, mutual_friends)`` of the wanted users only.

    Wanted ids are looked up in the lists first, and only those found are paired with the rest of
    their list, so no pair without a wanted user is made. Only lists longer than ``block_size`` are
    shuffled, to spread their work. A self pair ``(x, x)`` is met from both of its positions, so its
    score is half its count and it yields two rows.
    """
    wanted = F.broadcast(wanted)
    short = lists.where(F.size("friends") <= block_size).select(
        F.col("friends").alias("_left"), F.lit(None).cast("array<bigint>").alias("_right")
    )
    long = _position_blocks(lists.where(F.size("friends") > block_size), (), block_size, both_ways=True)
    places = short.unionByName(long).select(F.posexplode("_left").alias("_i", "user_id"), "_left", "_right")
    before, after = F.slice("_left", F.lit(1), F.col("_i")), F.slice("_left", F.col("_i") + 2, F.size("_left"))
    second = places.join(wanted, "user_id", "left_semi").select(
        "user_id", F.explode(F.coalesce("_right", F.concat(before, after))).alias("candidate_id"), F.lit(1).alias("tag")
    )
    edges = lists.select("user_id", F.explode("friends").alias("candidate_id"), F.lit(-1).alias("tag"))
    back = edges.select(F.col("candidate_id").alias("user_id"), F.col("user_id").alias("candidate_id"), "tag")
    touching = second.unionByName(edges.unionByName(back).join(wanted, "user_id", "left_semi"))
    scored = (
        touching.groupBy("user_id", "candidate_id")
        .agg(F.count(F.when(F.col("tag") > 0, 1)).alias("_n"), F.min("tag").alias("_tag"))
        .where(F.col("_tag") > 0)
    )
    self_pair = F.col("user_id") == F.col("candidate_id")
    return scored.select(
        "user_id",
        "candidate_id",
        F.when(self_pair, F.col("_n") / 2).otherwise(F.col("_n")).cast("bigint").alias("mutual_friends"),
        F.explode(F.array_repeat(F.lit(True), F.when(self_pair, 2).otherwise(1))).alias("_copy"),
    ).drop("_copy")


def recommend_for_users(
    lists: DataFrame,
    users: DataFrame,
    k: int = DEFAULT_K,
    user: str = "user_id",
    block_size: int = DEFAULT_BLOCK_SIZE,
    broadcast_limit: int = BROADCAST_USERS_LIMIT,
) -> DataFrame:
    """Recommendations of the users named in ``users``, scored on the whole graph.

    Scores come from every list, not only the wanted users' own rows. The distinct wanted ids are
    counted first: up to ``broadcast_limit`` they are broadcast to the lists and only pairs with
    one of them are made; beyond it the whole graph is ranked and then semi-joined.
    """
    wanted = users.select(F.col(user).alias("user_id")).where(F.col("user_id").isNotNull()).distinct()
    if wanted.count() <= broadcast_limit:
        candidates = _wanted_candidates(lists, wanted, block_size)
        return recommendation_lists(top_k_candidates(candidates, k))
    recs = recommend_friends(lists, k, block_size=block_size)
    return recs.join(wanted, "user_id", "left_semi")


def recommendations_for_requests(
    lists: DataFrame, requests: DataFrame, k: int = DEFAULT_K, block_size: int = DEFAULT_BLOCK_SIZE
) -> DataFrame:
    """Answer each request once with the requested user's list, empty when there is none.

    Requests are ``(request_id, user_id, requested_at)``; a request delivered twice is one request
    and a request without a user gets no answer.
    """
    asked = requests.where(F.col("user_id").isNotNull()).dropDuplicates(["request_id"])
    recs = recommend_for_users(lists, asked, k, block_size=block_size)
    empty = F.array().cast("array<bigint>")
    return asked.join(recs, "user_id", "left").select(
        "request_id",
        "user_id",
        "requested_at",
        F.coalesce("recommendations", empty).alias("recommendations"),
    )


def graph_ids(lists: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Every id of the graph with ``has_row``: true when it owns a list, false when only listed."""
    owners = lists.select(*by, "user_id", F.lit(True).alias("has_row"))
    listed = lists.select(*by, F.explode("friends").alias("user_id"), F.lit(False).alias("has_row"))
    return owners.unionByName(listed).groupBy(*by, "user_id").agg(F.max("has_row").alias("has_row"))


def _served_by_neighbours(lists: DataFrame) -> DataFrame:
    """Users of lists with several places: ``(user_id, served)``, true if one next to them in a list is a candidate.

    The last place is next to the first. So every place makes one pair, however long its list is.
    """
    after = F.transform("friends", lambda x, i: F.struct(x.alias("a"), F.get("friends", (i + 1) % F.size("friends")).alias("b")))
    beside = lists.where(F.size("friends") > 1).select(F.inline(after)).select(
        F.least("a", "b").alias("user_a"), F.greatest("a", "b").alias("user_b"), F.lit(1).alias("tag")
    )
    tagged = beside.unionByName(direct_edges(lists).withColumn("tag", F.lit(-1)))
    pairs = tagged.groupBy("user_a", "user_b").agg(F.min("tag").alias("least"), F.max("tag").alias("most")).where("most > 0")
    users = pairs.select(F.explode(F.array("user_a", "user_b")).alias("user_id"), (F.col("least") > 0).alias("served"))
    return users.groupBy("user_id").agg(F.max("served").alias("served"))


def users_without_recommendations(
    lists: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE, broadcast_limit: int = BROADCAST_USERS_LIMIT
) -> DataFrame:
    """Ids of the graph that get no recommendation row, with ``has_row``.

    A user gets a row exactly when it has a candidate, so one is enough and nothing is ranked. Nearly every user
    has one next to it in a list. Only the others are paired with all users of their lists; above
    ``broadcast_limit`` such users the whole graph is scored.
    """
    known = write_scratch(_served_by_neighbours(lists), "served")
    open_users = known.where("not served").select("user_id")
    if open_users.count() <= broadcast_limit:
        found = _wanted_candidates(lists, open_users, block_size)
    else:
        found = mirror_candidates(candidate_pairs(lists, (), block_size, both_ways=True), both_ways=True)
    served = known.where("served").select("user_id").unionByName(found.select("user_id").distinct())
    return graph_ids(lists).join(served, "user_id", "left_anti").select("user_id", "has_row")


def symmetric_friend_lists(lists: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One sorted, duplicate-free, symmetric friend list per id of the graph, self links removed.

    ``u`` and ``v`` are friends when a list of either names the other. Ids that own a list or are
    listed all get a row; an id without other friends gets an empty list.
    """
    links = lists.select(*_cols(by), "user_id", F.explode_outer("friends").alias("_f"))
    other = F.when(F.col("_f") != F.col("user_id"), F.col("_f"))
    forward = links.select(*_cols(by), F.col("user_id").alias("_u"), other.alias("_v"))
    backward = links.where(F.col("_f").isNotNull()).select(
        *_cols(by),
        F.col("_f").alias("_u"),
        F.when(F.col("_f") != F.col("user_id"), F.col("user_id")).alias("_v"),
    )
    return (
        forward.unionByName(backward)
        .groupBy(*by, "_u")
        .agg(F.array_sort(F.collect_set("_v")).alias("friends"))
        .select(*by, F.col("_u").alias("user_id"), "friends")
    )


def _symmetric_links(lists: DataFrame, by: Sequence[str]) -> DataFrame:
    """Every listed link in both directions, self links dropped and repeats kept."""
    links = lists.select(*_cols(by), "user_id", F.explode("friends").alias("_f")).where(
        F.col("_f") != F.col("user_id")
    )
    forward = links.select(*_cols(by), "user_id", F.col("_f").alias("friend_id"))
    backward = links.select(*_cols(by), F.col("_f").alias("user_id"), F.col("user_id").alias("friend_id"))
    return forward.unionByName(backward)


def _symmetric_blocks(
    links: DataFrame, by: Sequence[str], block_size: int
) -> DataFrame:
    """Block rows ``(*by, user_id, _left, _right)`` covering every two friends of each user.

    ``links`` are ``(*by, user_id, friend_id)`` rows and may repeat. A user with ``d`` link rows
    hashes its friends into ``ceil(d / block_size)`` blocks, so a block holds at most about
    ``block_size`` distinct ids however large ``d`` is. Every copy of a friend hashes to the same
    block, so the block's set removes repeats without a separate distinct over all links. Each block is then copied
    once to every block pair it takes part in, and the pair ``(lo, hi)`` gathers its one or two
    blocks under its own key. No user's friend set is gathered in one place, and a hub's block pairs spread over all
    tasks. Copies total ``d * ceil(d / block_size)`` ids, a ``block_size``-th of the pairs made.
    A user with one block skips the copies: its block is already its only block row.
    """
    keys = [*by, "user_id"]
    # Only users with more than block_size links need several blocks. There are at most
    # links / block_size of them, so this side of the join is small enough for the adaptive planner
    # to broadcast once its size is measured, and the links are not shuffled for the join.
    hubs = (
        links.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_d"))
        .where(F.col("_d") > block_size)
    )
    tasks = shuffle_partitions(links.sparkSession)
    nb = F.coalesce(F.ceil(F.col("_d") / block_size).cast("int"), F.lit(1))
    blocks = (
        links.join(hubs, keys, "left")
        .select(
            *keys,
            nb.alias("_nb"),
            F.pmod(F.xxhash64("friend_id"), nb).cast("int").alias("_b"),
            "friend_id",
        )
        .repartition(tasks, *keys, "_b")
        .groupBy(*keys, "_nb", "_b")
        .agg(F.collect_set("friend_id").alias("_ids"))
    )
    single = blocks.where(F.col("_nb") == 1).select(
        *keys, F.col("_ids").alias("_left"), F.lit(None).cast("array<bigint>").alias("_right")
    )
    copies = blocks.where(F.col("_nb") > 1).select(
        *keys, "_b", "_ids", F.explode(F.sequence(F.lit(0), F.col("_nb") - 1)).alias("_j")
    ).select(
        *keys,
        F.least("_b", "_j").alias("_lo"),
        F.greatest("_b", "_j").alias("_hi"),
        F.struct("_b", "_ids").alias("_part"),
    )
    # Without these explicit exchanges, a join on the user would leave all blocks of a hub in one task.
    paired = copies.repartition(tasks, *keys, "_lo", "_hi").groupBy(*keys, "_lo", "_hi").agg(F.collect_list("_part").alias("_parts"))
    diagonal = F.col("_lo") == F.col("_hi")

    def side(b: str):
        return F.get(F.filter("_parts", lambda p: p["_b"] == F.col(b)), 0)["_ids"]

    multi = paired.where(diagonal | (F.size("_parts") == 2)).select(
        *keys,
        side("_lo").alias("_left"),
        F.when(~diagonal, side("_hi")).alias("_right"),
    )
    # Block rows are few and small, but each makes up to block_size^2 pairs: spread them evenly
    # instead of leaving them in the few tasks their small shuffle output would coalesce into.
    return single.unionByName(multi).repartition(tasks)


def symmetric_candidate_pairs(
    lists: DataFrame, by: Sequence[str] = (), block_size: int = DEFAULT_BLOCK_SIZE, both_ways: bool = False
) -> DataFrame:
    """Candidate pairs of the symmetric graph, scored by common friends: ``(user_a, user_b, mutual_friends)``.

    ``both_ways`` is that of ``scored_pairs``.
    """
    links = _symmetric_links(lists, by)
    pairs = _count_pairs(links.groupBy(*by, "user_id").agg(F.count("*").alias("n")))
    return (
        _score_blocks(_symmetric_blocks(links, by, block_size), by, pairs, both_ways)
        .where(~F.col("direct"))
        .select(*by, "user_a", "user_b", "mutual_friends")
    )


def recommend_friends_symmetric(
    lists: DataFrame, k: int = DEFAULT_K, block_size: int = DEFAULT_BLOCK_SIZE
) -> DataFrame:
    """Recommendations on the symmetric, duplicate-free graph: non-friends ranked by common friends.

    Pairs come from bounded blocks of each user's distinct friends, so this never builds a
    user's whole friend list; see ``symmetric_friend_lists`` for that list as a result.
    """
    candidates = mirror_candidates(symmetric_candidate_pairs(lists, (), block_size, both_ways=True), both_ways=True)
    return recommendation_lists(top_k_candidates(candidates, k))


def pair_expansion_by_user(lists: DataFrame) -> DataFrame:
    """Per list owner: its lines, list entries and generated second-degree pairs."""
    d = F.size("friends").cast("bigint")
    return lists.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(d).alias("entries"),
        F.sum(F.expr("CAST(size(friends) AS BIGINT) * (size(friends) - 1) div 2")).cast("bigint").alias("generated_pairs"),
    )


def graph_pair_totals(
    lists: DataFrame, k: int = DEFAULT_K, block_size: int = DEFAULT_BLOCK_SIZE
) -> DataFrame:
    """One row of size measures of the recommendation work.

    ``generated_pairs`` and ``direct_edges`` follow from the list lengths; ``distinct_pairs`` and
    ``candidate_pairs`` count the scored pairs; the last two count the users with candidates and
    those whose list of ``k`` would hold fewer than ten ids, without ranking anything.
    """
    d = F.size("friends").cast("bigint")
    metrics = [
        "generated_pairs",
        "distinct_pairs",
        "candidate_pairs",
        "direct_edges",
        "users_with_recommendations",
        "users_with_fewer_than_ten",
    ]

    def row(**values: Column) -> list[Column]:
        return [values.get(m, F.lit(None).cast("bigint")).cast("bigint").alias(m) for m in metrics]

    pairs_per_list = F.expr("CAST(size(friends) AS BIGINT) * (size(friends) - 1) div 2")
    sizes = lists.agg(*row(generated_pairs=F.sum(pairs_per_list), direct_edges=F.coalesce(F.sum(d), F.lit(0))))
    # A user's list holds min(k, candidate entries) ids, so counting entries per user is enough. A pair of two
    # users is met from either and counts where its first user is; a user paired with itself has two entries.
    once, candidate = F.col("user_a") <= F.col("user_b"), ~F.col("direct")
    per_user = scored_pairs(lists, (), block_size, both_ways=True).groupBy("user_a").agg(
        F.count(F.when(once & (F.col("mutual_friends") > 0), 1)).alias("_pairs"),
        F.count(F.when(once & candidate, 1)).alias("_candidates"),
        (F.count(F.when(candidate, 1)) + F.count(F.when(candidate & (F.col("user_a") == F.col("user_b")), 1))).alias("_n"),
    )
    served = per_user.agg(
        *row(
            distinct_pairs=F.sum("_pairs"),
            candidate_pairs=F.sum("_candidates"),
            users_with_recommendations=F.count(F.when(F.col("_n") > 0, 1)),
            users_with_fewer_than_ten=F.count(F.when((F.col("_n") > 0) & (F.least(F.col("_n"), F.lit(k)) < 10), 1)),
        )
    )
    combined = sizes.unionByName(served)
    return combined.agg(*[F.coalesce(F.max(m), F.lit(0)).alias(m) for m in metrics])


def approx_candidate_pair_count(
    lists: DataFrame, lg_config_k: int = 19, block_size: int = DEFAULT_BLOCK_SIZE
) -> DataFrame:
    """Estimate the number of distinct candidate pairs without shuffling any pair.

    The candidate pairs are the distinct generated pairs minus the direct edges, so their number
    is ``|pairs ∪ edges| - |edges|``. Both terms are HyperLogLog sketches merged from per-task
    partial sketches; ``generated_pairs`` is exact.
    """
    tagged = tagged_connections(lists, (), block_size).select(
        F.xxhash64("user_a", "user_b").alias("_key"), "tag"
    )
    est = tagged.agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("_key", lg_config_k)).alias("_all"),
        F.hll_sketch_estimate(
            F.hll_sketch_agg(F.when(F.col("tag") < 0, F.col("_key")), lg_config_k)
        ).alias("_direct"),
        F.count(F.when(F.col("tag") > 0, 1)).alias("generated_pairs"),
    )
    return est.select(
        F.greatest(F.col("_all") - F.col("_direct"), F.lit(0)).cast("double").alias("candidate_pairs_est"),
        F.col("generated_pairs").cast("bigint"),
    )


def candidate_score_histogram(lists: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """How many candidate pairs have each mutual-friend count: ``(mutual_friends, pairs)``."""
    return (
        candidate_pairs(lists, (), block_size)
        .groupBy("mutual_friends")
        .agg(F.count(F.lit(1)).alias("pairs"))
    )


def recommendations_by_degree(
    lists: DataFrame, k: int = DEFAULT_K, block_size: int = DEFAULT_BLOCK_SIZE
) -> DataFrame:
    """How list length shapes recommendations, per power-of-two bucket of a user's list entries.

    A user's degree is the number of entries in the lists it owns (0 for an id that is only
    listed); bucket ``[2^b, 2^(b+1) - 1]`` holds degrees with ``b + 1`` binary digits. Per bucket:
    ``users``, ``users_with_recommendations``, ``full_lists`` (users given ``k`` ids),
    ``mean_recommendations`` over all its users and ``mean_top_score`` (the best candidate's
    mutual friends) over those with recommendations.

    Owners, listed ids and ranked candidates are unioned into one aggregate by user, so no join
    is planned and a much-listed id sends one partial row per task.
    """
    top = top_k_candidates(mirror_candidates(candidate_pairs(lists, (), block_size, both_ways=True), both_ways=True), k)
    zero = F.lit(0).cast("bigint")
    none = F.lit(None).cast("bigint")
    owners = lists.select("user_id", F.size("friends").cast("bigint").alias("entries"), zero.alias("recs"), none.alias("score"))
    listed = lists.select(F.explode("friends").alias("user_id"), zero.alias("entries"), zero.alias("recs"), none.alias("score"))
    ranked = top.select("user_id", zero.alias("entries"), F.lit(1).cast("bigint").alias("recs"), F.col("mutual_friends").cast("bigint").alias("score"))
    per_user = (
        owners.unionByName(listed)
        .unionByName(ranked)
        .groupBy("user_id")
        .agg(F.sum("entries").alias("degree"), F.sum("recs").alias("recs"), F.max("score").alias("top_score"))
    )
    low = F.when(F.col("degree") == 0, zero).otherwise(
        F.expr("shiftleft(CAST(1 AS BIGINT), length(bin(degree)) - 1)")
    )
    high = F.when(F.col("degree") == 0, zero).otherwise(low * 2 - 1)
    return (
        per_user.select(low.alias("degree_low"), high.alias("degree_high"), "recs", "top_score")
        .groupBy("degree_low", "degree_high")
        .agg(
            F.count(F.lit(1)).alias("users"),
            F.count(F.when(F.col("recs") > 0, 1)).alias("users_with_recommendations"),
            F.count(F.when(F.col("recs") >= k, 1)).alias("full_lists"),
            F.avg("recs").alias("mean_recommendations"),
            F.avg("top_score").alias("mean_top_score"),
        )
    )


def recommendation_overlap(
    lists: DataFrame, k: int = DEFAULT_K, block_size: int = DEFAULT_BLOCK_SIZE
) -> DataFrame:
    """Per user, how the recommendations on the graph as listed compare with the symmetric graph's.

    Returns ``(user_id, listed, symmetric, common, same)``: the number of ids in each list, the ids
    in both, and whether the two lists are equal. A user with recommendations on either graph gets
    a row. Both sides hold at most one row per user, so the full outer join on the user id is a
    plain shuffle join with no hot key.
    """
    listed = recommend_friends(lists, k, block_size=block_size).select(
        "user_id", F.col("recommendations").alias("_l")
    )
    symmetric = recommend_friends_symmetric(lists, k, block_size).select(
        "user_id", F.col("recommendations").alias("_s")
    )
    empty = F.array().cast("array<bigint>")
    joined = listed.join(symmetric, "user_id", "full").select(
        "user_id", F.coalesce("_l", empty).alias("_l"), F.coalesce("_s", empty).alias("_s")
    )
    return joined.select(
        "user_id",
        F.size("_l").alias("listed"),
        F.size("_s").alias("symmetric"),
        F.size(F.array_intersect("_l", "_s")).alias("common"),
        (F.col("_l") == F.col("_s")).alias("same"),
    )


def friend_list_faults(lists: DataFrame) -> DataFrame:
    """Owners whose lists distort scores: ``(user_id, list_rows, repeated_entries, self_links, one_way_links)``.

    Reports every owner with several lists, an id repeated in a list, itself in a list, or a listed user
    whose own lists don't name the owner (also one without a list). A link and its answer have the same two
    ids, so one aggregate over both directions finds the unanswered ones.
    """
    none = F.lit(0).cast("bigint")
    own = lists.select(
        "user_id",
        F.lit(1).cast("bigint").alias("list_rows"),
        (F.size("friends") - F.size(F.array_distinct("friends"))).cast("bigint").alias("repeated_entries"),
        F.size(F.filter("friends", lambda f: f == F.col("user_id"))).cast("bigint").alias("self_links"),
        none.alias("one_way_links"),
    )
    links = lists.select("user_id", F.explode("friends").alias("friend")).where("user_id != friend")
    both = links.groupBy(F.least("user_id", "friend"), F.greatest("user_id", "friend")).agg(
        F.min("user_id").alias("user_id"), F.max("user_id").alias("other")
    )
    one_way = both.where("user_id = other").select(
        "user_id", *[none.alias(c) for c in own.columns[1:4]], F.lit(1).cast("bigint").alias("one_way_links")
    )
    found = own.unionByName(one_way).groupBy("user_id").agg(*[F.sum(c).alias(c) for c in own.columns[1:]])
    return found.where("list_rows > 1 or repeated_entries > 0 or self_links > 0 or one_way_links > 0")


def request_coverage_by_day(
    lists: DataFrame, requests: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE
) -> DataFrame:
    """How lookup requests fared per UTC day: ``(day, requests, broken, answered, empty)``.

    A request delivered twice counts once. Requests are added up per day and user before they meet the
    recommendations, so a user asked for very often makes a row per day.
    """
    day = F.to_date(F.convert_timezone(None, F.lit("UTC"), F.col("requested_at").cast("timestamp_ntz")))
    asked = requests.dropDuplicates(["request_id"]).groupBy(day.alias("day"), "user_id").agg(F.count("*").alias("n"))
    served = recommend_for_users(lists, requests, 1, block_size=block_size).select("user_id", F.lit(True).alias("served"))
    asked = asked.join(served, "user_id", "left")
    state = F.when(F.col("user_id").isNull(), "broken").when(F.col("served"), "answered").otherwise("empty")

    def total(name: str) -> Column:
        return F.coalesce(F.sum(F.when(state == name, F.col("n"))), F.lit(0)).alias(name)

    return asked.groupBy("day").agg(F.sum("n").alias("requests"), total("broken"), total("answered"), total("empty"))
