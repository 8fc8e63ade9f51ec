"""An exact Jaccard similarity self-join on word shingles, using a token-group matrix.

1. Documents that cannot reach the threshold against the union of all others are pruned.
2. The rest are partitioned into bounded-size *groups* of similar documents. A group stores the
   union of its tokens.
3. The matrix records which groups contain each token. Groups are joined on their rarest tokens only.
4. For each candidate pair of groups, a query's overlap with the other group's union bounds its
   similarity to all the members, and only groups that pass this bound are verified member by member.

No step drops a matching pair; shingles are compared by 64-bit hashes. To find components, each group
is first compared only with the leaders of its tokens. Groups connected in that pass are not compared
again, so the work on a large cluster of near-duplicates scales with its size, not its number of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    struct,
)

from loanloom.llm.components import connected_components
from loanloom.llm.shingles import SimilarityParams, screen
from loanloom.llm.survivors import drop_rejected, filter_by_keys, build_keyed_texts
from loanloom.llm.token_groups import TokenGroup
from loanloom.llm.token_matrix import BLOCK_SETS, build_matrix, build_groups
from loanloom.llm.transport import map_rows
from loanloom.operators.joins import salt_column, salted_join, with_group_aggregates
from loanloom.sources.scratch import stored, materialize_result

_EXPLODE_PROBES_EXPR = "inline(arrays_zip(token, size, reach, leads))"
_SIZE_FILTER = "size <= other.reach AND other.size <= reach"


@dataclass(frozen=True)
class GroupIndex:
    """The materialised index tables of the similarity join.

    A null or blank text has no shingles and matches nothing. Every row is a document, even with a
    null or duplicate ``doc_id``; duplicate rows match each other. Other columns are ignored, and
    empty input gives empty output.
    """

    similarity: SimilarityParams
    isolated: DataFrame
    groups: DataFrame
    matrix: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, similarity=SimilarityParams(), block_sets=BLOCK_SETS
    ) -> GroupIndex:
        """Index ``docs``. ``block_sets`` affects only how the work is partitioned."""
        texts = build_keyed_texts(docs)
        screened = stored(screen(texts, similarity), "screened")
        candidates = filter_by_keys(texts, screened.filter("NOT isolated"))
        groups = stored(
            build_groups(candidates, similarity, block_sets), "token-groups"
        )
        matrix = stored(build_matrix(groups, similarity), "token-matrix")
        isolated = screened.filter("isolated").selectExpr("key AS doc_id", "n_shingles")
        return cls(similarity, isolated, groups, matrix)

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` for each row.

        The component ID is the smallest ``doc_id`` in the component, or null if all its IDs are null.
        """
        singletons = self.isolated.selectExpr(
            "*", "doc_id AS component_id", "1L AS component_size"
        )
        return singletons.union(self.judged_members().select(*singletons.columns))

    def judged_members(self) -> DataFrame:
        """Return the ``components`` output for unpruned rows, plus ``text_hash`` and ``is_first``."""
        groups = _with_component(
            self.groups.select("group", "members"), self._families()
        )
        sort_keys_expr = (
            "transform(members, m -> struct(m.doc_id IS NULL, m.doc_id, m.text_hash))"
        )
        aggregates = expr(f"min(array_min({sort_keys_expr})) AS first"), expr(
            "sum(size(members)) AS rows"
        )
        rows = with_group_aggregates(
            groups, ["family"], "group", *aggregates
        ).selectExpr("*", "inline(members)")
        return rows.selectExpr(
            *(
                "doc_id",
                "n_shingles",
                "first.doc_id AS component_id",
                "rows AS component_size",
            ),
            *(
                "text_hash",
                "doc_id <=> first.doc_id AND text_hash = first.text_hash AS is_first",
            ),
        )

    def link_counts(self) -> DataFrame:
        """Return each row's ``doc_id`` and ``n_links``, the number of other rows that it matches.

        Document pairs are counted in blocks and never emitted. Unlike ``components``, this must
        compare every pair of groups in a component, so its runtime is quadratic in their number.
        """
        similarity = self.similarity

        def count_links(rows: Iterator[dict]) -> Iterator[dict]:
            for left, right in (row["groups"] for row in rows):
                adjacency = TokenGroup.unpack(left).links_to(
                    TokenGroup.unpack(right), similarity
                )
                yield {"group": left["group"], "links": adjacency @ right["copies"]}
                yield {"group": right["group"], "links": left["copies"] @ adjacency}

        pairs = stored(
            find_candidate_pairs(self.matrix.withColumn("family", col("group"))),
            "group-pairs",
        )
        counts = map_rows(
            self._opened(pairs), count_links, "group long, links array<long>"
        )
        counts = counts.union(self.groups.select("group", "links"))
        totals = counts.selectExpr("group", "posexplode(links) AS (member, links)")
        totals = totals.groupBy("group", "member").agg(F.sum("links").alias("n_links"))
        members = self.groups.selectExpr("group", "inline(members)").join(
            totals, ["group", "member"]
        )
        return members.select("doc_id", "n_links").union(
            self.isolated.selectExpr("doc_id", "0L")
        )

    def _families(self) -> DataFrame:
        roots = connected_components(
            self._linked(stored(find_leader_pairs(self.matrix), "group-pairs"))
        )
        pairs = stored(
            find_candidate_pairs(_with_component(self.matrix, roots)), "group-pairs"
        )
        return (
            roots
            if pairs.isEmpty()
            else connected_components(roots.union(self._linked(pairs)))
        )

    def _opened(self, pairs: DataFrame) -> DataFrame:
        """Look up both packed ``groups`` of each pair. The join is salted as either may be a hot key."""
        exploded = pairs.selectExpr("pair", "explode(pair) AS group")
        packed = self.matrix.selectExpr(
            "group", "struct(group, copies, tokens, bits, sizes) packed"
        )
        joined = salted_join(exploded, packed, ["group"], "pair")
        return (
            joined.groupBy("pair")
            .agg(collect_list("packed").alias("groups"))
            .drop("pair")
        )

    def _linked(self, pairs: DataFrame) -> DataFrame:
        similarity = self.similarity

        def verify_pairs(rows: Iterator[dict]) -> Iterator[dict]:
            for left, right in (row["groups"] for row in rows):
                if (
                    TokenGroup.unpack(left)
                    .links_to(TokenGroup.unpack(right), similarity)
                    .any()
                ):
                    yield {"node": left["group"], "root": right["group"]}

        return map_rows(self._opened(pairs), verify_pairs, "node long, root long")


def find_leader_pairs(matrix: DataFrame) -> DataFrame:
    """Pair each group with the two leaders of each of its probe tokens, as a ``pair`` of group IDs.

    One leader has the highest ``reach`` to ``size`` ratio, which is typical of an original with many
    edited copies. The other is chosen by hash, in case the first only quotes the text the rest share.
    """

    def build_leader_expr(score_expr: str) -> str:
        return f"max_by(struct(group, size, reach), if(leads, struct({score_expr}, group), NULL))"

    leaders = expr(
        f"array({build_leader_expr('reach / size')}, {build_leader_expr('xxhash64(group)')}) AS leaders"
    )
    with_leaders = with_group_aggregates(
        matrix.selectExpr("group", _EXPLODE_PROBES_EXPR), ["token"], "group", leaders
    )
    return _distinct_pairs(
        with_leaders.selectExpr("*", "explode(array_distinct(leaders)) AS other")
    )


def find_candidate_pairs(matrix: DataFrame) -> DataFrame:
    """Return every ``pair`` of groups that match on a probe token and differ in component (``family``).

    Probes are first joined to whole components, and then to individual groups only where the
    component could contain a match.
    """
    probes = matrix.selectExpr("family", "group", _EXPLODE_PROBES_EXPR)
    leading_probes = probes.filter("leads").select(
        "token",
        col("family").alias("other_family"),
        salt_column(probes, "group").alias("other_salt"),
        struct("group", "size", "reach").alias("other"),
    )
    component_bounds = leading_probes.groupBy("token", "other_family").agg(
        expr("struct(min(other.size) AS size, max(other.reach) AS reach) AS other"),
        collect_set("other_salt").alias("other_salt"),
    )
    candidates = salted_join(probes, component_bounds, ["token"], "group")
    candidates = candidates.filter(f"family <> other_family AND {_SIZE_FILTER}").drop(
        "other"
    )
    candidates = candidates.withColumn("other_salt", explode("other_salt"))
    return _distinct_pairs(
        candidates.join(leading_probes, ["token", "other_family", "other_salt"])
    )


def _distinct_pairs(candidates: DataFrame) -> DataFrame:
    pairs = candidates.filter(f"group <> other.group AND {_SIZE_FILTER}")
    return pairs.selectExpr("sort_array(array(group, other.group)) AS pair").distinct()


def _with_component(groups: DataFrame, roots: DataFrame) -> DataFrame:
    joined = groups.join(roots.withColumnRenamed("node", "group"), "group", "left")
    return joined.withColumn("family", coalesce("root", "group")).drop("root")


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityParams = SimilarityParams()
) -> DataFrame:
    """Return ``GroupIndex.components`` for ``docs`` and delete the intermediate index."""
    return materialize_result(
        lambda: GroupIndex.build(docs, similarity).components(), "near-copies"
    )


def drop_near_copies(
    docs: DataFrame, similarity: SimilarityParams = SimilarityParams()
) -> DataFrame:
    """Drop near-duplicates, keeping all columns of the row with the smallest ID in each component."""

    def flag_rows_to_keep() -> DataFrame:
        members = (
            GroupIndex.build(docs, similarity)
            .judged_members()
            .filter("component_size > 1")
        )
        return members.selectExpr("doc_id", "text_hash", "is_first AS kept")

    return drop_rejected(docs, flag_rows_to_keep)
