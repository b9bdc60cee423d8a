from collections import defaultdict
from hashlib import sha256

import pytest

from indexfeed.llm import merkle
from indexfeed.llm.merkle import (
    ParentNode,
    TreeShape,
    build_manifest,
    compute_root_from_proof,
    read_manifest,
)
from tests.llm.corpus import (
    create_documents_df,
    sort_rows,
    edge_case_rows,
    with_conflicting_columns,
)


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def compute_leaf_hash(row):
    values = (row[name] for name in ("doc_id", "source", "lang", "n_chars", "text"))
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def build_merkle_tree(nodes, arity):
    """Return the Merkle root and each leaf's inclusion proof (its left and right siblings at each level)."""
    proofs, span = [[] for _ in nodes], 1
    while len(nodes) > 1:
        for leaf_index, proof in enumerate(proofs):
            node_index = leaf_index // span
            start = node_index - node_index % arity
            proof.append(
                (
                    "".join(nodes[start:node_index]),
                    "".join(nodes[node_index + 1 : start + arity]),
                )
            )
        nodes, span = [
            digest(*nodes[start : start + arity])
            for start in range(0, len(nodes), arity)
        ], span * arity
    return nodes[0], proofs


def brute_force_proofs(rows, arity=3):
    """Return the expected (doc_id, source, leaf hash, subroot, root, proof) for each row."""
    rows_by_source = defaultdict(list)
    for row in sorted(
        rows,
        key=lambda row: (
            row.doc_id is not None,
            row.doc_id or 0,
            compute_leaf_hash(row),
        ),
    ):
        rows_by_source[row.source].append(row)
    sources = sorted(
        rows_by_source, key=lambda source: (source is not None, (source or "").encode())
    )
    subtrees = [
        build_merkle_tree(
            [compute_leaf_hash(row) for row in rows_by_source[source]], arity
        )
        for source in sources
    ]
    root, subroot_proofs = build_merkle_tree(
        [subroot for subroot, _ in subtrees], arity
    )
    return [
        (
            row.doc_id,
            source,
            compute_leaf_hash(row),
            subroot,
            root,
            proof + subroot_proof,
        )
        for source, (subroot, proofs), subroot_proof in zip(
            sources, subtrees, subroot_proofs, strict=True
        )
        for row, proof in zip(rows_by_source[source], proofs, strict=True)
    ]


def collect_proofs(manifest):
    return sort_rows(
        (*row[:-1], list(map(tuple, row.proof))) for row in manifest.proofs().collect()
    )


def generate_corpus(sizes):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return [
        (index * 37 % 1000 - 50, f"text\n{index} é", "en", source)
        for index, source in enumerate(sources)
    ]


@pytest.mark.parametrize("shape", [TreeShape(), TreeShape(3, 1), TreeShape(2, 3)])
def test_proofs_match_brute_force_for_full_and_partial_sibling_groups(spark, shape):
    sizes = {None: 2, "": 1, "Z": 3, "a": 4, "é": 9, "￿": 10, "\U0001f600": 28}
    rows = generate_corpus(sizes) + [
        (doc_id, text, None, "odd") for doc_id, text in edge_case_rows()
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows), ["digest", "tree", "place", "position", "key"]
    )
    manifest = build_manifest(docs_df, shape=shape)
    expected = brute_force_proofs(docs_df.collect(), shape.arity)
    assert collect_proofs(manifest) == sort_rows(expected)
    assert {
        compute_root_from_proof(leaf, proof) for _, _, leaf, _, _, proof in expected
    } == {manifest.root}


def test_stored_manifest_detects_changed_missing_and_added_rows(spark, tmp_path):
    rows = [(index, f"text {index}", "en", "ab"[index % 2]) for index in range(12)]
    rows += [
        (None, "no id", "en", "a"),
        (20, "one", "en", "a"),
        (20, "two", "en", "a"),
        (21, None, "en", "a"),
    ]
    build_manifest(create_documents_df(spark, rows), shape=TreeShape(3, 1)).write(
        str(tmp_path / "manifest")
    )
    manifest = read_manifest(spark, str(tmp_path / "manifest"))

    # Simulate tampering: change a text, change a source, make a null text empty, and edit one of two rows sharing an ID.
    tampered_rows = [
        (0, "text 0!", "en", "a"),
        (1, "text 1", "en", "a"),
        (21, "", "en", "a"),
        (20, "2", "en", "a"),
    ]
    current_df = create_documents_df(
        spark, [*rows[3:14], *tampered_rows, (99, "new", "en", "a")]
    )
    tampered_hashes = {
        row.doc_id: compute_leaf_hash(row)
        for row in create_documents_df(spark, tampered_rows).collect()
    }
    results = manifest.verify(current_df).collect()
    failures = {row.doc_id: row for row in results if not row.verified}
    assert (len(results), sum(row.verified for row in results)) == (16, 11)
    assert failures.pop(2).folded_root is None
    assert {doc_id: row.folded_root for doc_id, row in failures.items()} == {
        doc_id: compute_root_from_proof(leaf, failures[doc_id].proof)
        for doc_id, leaf in tampered_hashes.items()
    }
    assert sorted(row.doc_id for row in manifest.unlisted(current_df).collect()) == [
        0,
        1,
        20,
        21,
        99,
    ]
    with pytest.raises(FileNotFoundError):
        read_manifest(spark, str(tmp_path))


def test_fold_hashes_only_replacement_and_right_siblings(monkeypatch):
    update_sizes = []

    class CountingHasher:
        def __init__(self, state=None):
            self.state = state or sha256()
            self.hexdigest = self.state.hexdigest

        def copy(self):
            return CountingHasher(self.state.copy())

        def update(self, data):
            update_sizes.append(len(data))
            self.state.update(data)

    monkeypatch.setattr(merkle, "sha256", CountingHasher)
    children = [digest(name) for name in "abc"]
    replacement = digest("other")
    parent = ParentNode([child.encode() for child in children])
    for child_index in (0, 1, 2, 1):
        update_sizes.clear()
        assert parent.fold(child_index, replacement.encode()).decode() == digest(
            *children[:child_index], replacement, *children[child_index + 1 :]
        )
        assert sum(update_sizes) == 64 * (3 - child_index)


def test_root_is_leaf_hash_for_single_row_and_none_for_empty_input(spark):
    single_row_df = create_documents_df(spark, [(1, "alone")])
    [row] = build_manifest(single_row_df).verify(single_row_df).collect()
    assert (row.subroot, row.root, row.folded_root, row.proof, row.verified) == (
        *[compute_leaf_hash(single_row_df.first())] * 3,
        [],
        True,
    )
    empty_manifest = build_manifest(create_documents_df(spark, []))
    assert (empty_manifest.root, empty_manifest.verify(single_row_df).collect()) == (
        None,
        [],
    )
