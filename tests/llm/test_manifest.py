"""Test the Merkle manifest against reference trees built in memory on the driver."""

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from fleetpulse.llm import queries
from fleetpulse.llm.corpus import read_corpus
from fleetpulse.llm.manifest import (
    LEAF_FIELDS,
    Manifest,
    TreeShape,
    build_manifest,
    copy_path,
    compute_root_from_proof,
    leaf_digest,
)
from tests.llm.support import documents, make_edge_case_rows, rows_match


def digest(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def leaf_of(row, **replaced):
    values = (replaced.get(name, row[name]) for name in LEAF_FIELDS)
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def build_merkle_levels(nodes, arity):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append(
            [
                digest(*levels[-1][i : i + arity])
                for i in range(0, len(levels[-1]), arity)
            ]
        )
    return levels


def iter_proof_siblings(levels, index, arity):
    for nodes in levels[:-1]:
        group_start = index - index % arity
        yield "".join(nodes[group_start:index]), "".join(
            nodes[index + 1 : group_start + arity]
        )
        index //= arity


def reference_manifest(rows, arity=3):
    """Yield each row with its leaf digest, subroot, root and inclusion proof."""
    rows_by_source = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (row.doc_id is not None, row.doc_id, leaf_of(row))
    ):
        rows_by_source[row.source].append(row)
    sources = sorted(
        rows_by_source, key=lambda source: (source is not None, (source or "").encode())
    )
    trees = [
        build_merkle_levels(list(map(leaf_of, rows_by_source[source])), arity)
        for source in sources
    ]
    top_tree = build_merkle_levels([tree[-1][0] for tree in trees], arity)
    for source_idx, (source, tree) in enumerate(zip(sources, trees)):
        for leaf_idx, row in enumerate(rows_by_source[source]):
            proof = (
                *iter_proof_siblings(tree, leaf_idx, arity),
                *iter_proof_siblings(top_tree, source_idx, arity),
            )
            yield row, tree[0][leaf_idx], tree[-1][0], top_tree[-1][0], proof


def assert_proofs(proofs_df, docs_df, arity=3):
    actual = [(*row[:4], tuple(map(tuple, row.proof))) for row in proofs_df.collect()]
    assert rows_match(
        actual,
        [
            (row.doc_id, *rest)
            for row, *rest in reference_manifest(docs_df.collect(), arity)
        ],
    )


def make_corpus_df(spark, rows):
    return documents(spark, rows, "source string, lang string, n_chars long")


def test_proofs_match_reference_on_sample_corpus(spark, sample):
    assert_proofs(queries.merkle_manifest(spark, sample), read_corpus(spark, sample))


@pytest.mark.parametrize("shape", [TreeShape(3, 1), TreeShape(2, 2)], ids=str)
def test_edge_case_rows_across_tree_heights_and_tiers(spark, shape):
    # Sources must sort by UTF-8 bytes; UTF-16 order would put the emoji before the ligature.
    sizes = {
        None: 2,
        "": 1,
        " ": 3,
        "B": 4,
        "a": 9,
        "é": 10,
        "ﬁ": 27,
        "😀": 28,
        "-": 1,
        "0": 1,
    }
    rows = [
        (n * 37 % 101, f"text {n}", source, "pt", n)
        for source, size in sizes.items()
        for n in range(size)
    ]
    docs_df = make_corpus_df(
        spark, rows + [(*row, "odd", None, None) for row in make_edge_case_rows()]
    )
    assert_proofs(build_manifest(docs_df, shape).proofs(), docs_df, shape.arity)


@pytest.mark.parametrize("rows", [[], [(1, "alone", None, None, None)]], ids=len)
def test_empty_or_single_row_corpus(spark, rows):
    docs_df = make_corpus_df(spark, rows)
    assert_proofs(build_manifest(docs_df).proofs(), docs_df)


def test_version_root_matches_manifest_of_edited_corpus(spark, tmp_path):
    docs_df = make_corpus_df(
        spark, [(n, f"text {n}", "ab"[n % 7 == 0], "pt", 6) for n in range(40)]
    )
    manifest = build_manifest(docs_df, TreeShape(3, 2))
    manifest.leaves.write.parquet(f"{tmp_path}/leaves")
    manifest.blocks.write.parquet(f"{tmp_path}/blocks")
    reloaded = Manifest(
        *(spark.read.parquet(f"{tmp_path}/{name}") for name in ("leaves", "blocks")),
        manifest.shape,
    )
    new_texts = [(0, "new"), (5, "new"), (5, "new"), (5, None), (6, "text 6"), (39, "")]
    edits_df = docs_df.join(
        spark.createDataFrame(new_texts, "doc_id long, new string"), "doc_id"
    ).select(
        leaf_digest().alias("leaf"), leaf_digest(text=F.col("new")).alias("edited")
    )
    versions = (
        reloaded.versions(edits_df)
        .withColumn("folded", compute_root_from_proof(F.col("leaf"), F.col("proof")))
        .collect()
    )

    rows = docs_df.collect()

    def compute_root_after_edit(doc_id, text):
        edited_rows = [
            type(row)(**row.asDict() | {"text": text}) if row.doc_id == doc_id else row
            for row in rows
        ]
        return next(reference_manifest(edited_rows))[3]

    unchanged = [
        (row.doc_id, row.text) for row in rows if row.doc_id not in dict(new_texts)
    ]
    expected = [
        (doc_id, compute_root_after_edit(doc_id, text))
        for doc_id, text in {*new_texts, *unchanged}
    ]
    assert rows_match([(row.doc_id, row.version_root) for row in versions], expected)
    assert all(row.folded == row.root for row in versions)
    assert all(
        len(row.copies) == (row.doc_id in (0, 5, 39)) * (len(row.proof) + 1)
        for row in versions
    )


def test_path_copy_shares_all_nodes_outside_edited_path():
    def collect_node_ids(node):
        return {id(node)}.union(*map(collect_node_ids, node.children))

    shape = TreeShape(3, 4)
    leaves = [digest(str(n)) for n in range(50)]
    root = shape.grow(leaves, 4)
    copies = copy_path(shape.path(root, 4, 31), digest("edited"))
    assert (
        collect_node_ids(copies[-1]) - collect_node_ids(root) == set(map(id, copies))
        and len(copies) == 5
    )
    assert copies[-1] == shape.grow([*leaves[:31], digest("edited"), *leaves[32:]], 4)
    assert root == shape.grow(leaves, 4)
