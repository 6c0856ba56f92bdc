"""Whitening against numpy's own eigenvalues and covariance, on made-up vectors."""

import math

import numpy as np
import pytest

from termdesk.llm.whitening import fit, leading_components, on_grid, usable, whitened_embeddings
from tests.llm.rows import write

SCHEMA = "vec_id bigint, embedding array<float>, deviation string"


def check_components(covariance, wanted):
    values, vectors = leading_components(covariance, wanted)
    expected = np.linalg.eigvalsh(covariance)[::-1][:wanted]
    expected = expected[expected > 1e-10 * expected[0]]
    assert np.allclose(values, expected, rtol=1e-12, atol=1e-12 * expected[0])
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)
    assert np.abs(covariance @ vectors - vectors * values).max() < 1e-12 * expected[0]


@pytest.mark.parametrize("size,wanted", [(1, 3), (2, 2), (7, 3), (64, 32), (150, 40)])
def test_components_are_eigenvectors(size, wanted):
    rng = np.random.default_rng(size)
    a = rng.standard_normal((size, 3 * size)) * np.linspace(1, 3, size)[:, None]
    check_components(a @ a.T, wanted)


def test_equal_and_close_eigenvalues_have_orthogonal_vectors():
    turn = np.linalg.qr(np.random.default_rng(3).standard_normal((20, 20)))[0]
    for values in ([5.0] * 6 + [2.0] * 14, [4 + 1e-9 * i for i in range(20)], [3.0] * 10 + [0.0] * 10):
        check_components(turn @ np.diag(values) @ turn.T, 8)
    check_components(np.eye(9), 5)
    assert leading_components(np.zeros((4, 4)), 3)[0].size == 0


def test_whitened_values_have_unit_covariance(spark, tmp_path):
    rng = np.random.default_rng(8)
    vectors = rng.standard_normal((500, 6)) @ rng.standard_normal((6, 6))
    vectors[:, 5] = 0.25  # does not vary
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)] + [(3, vectors[3].tolist(), None)]
    odd = [(900, None, ""), (901, [], ""), (902, [1.0] * 5 + [None], ""), (903, [math.nan] * 6, ""), (904, [math.inf] * 6, ""), (905, [1.0], "")]
    write(spark.createDataFrame(rows + odd, SCHEMA).repartition(5), tmp_path, "embeddings")
    found = whitened_embeddings(spark, str(tmp_path)).toPandas()
    assert len(found) == 501 * 5 and set(found.n) == {501}

    x = np.floor(64 * np.array([np.float32(r[1]) for r in rows], np.float64)).astype(int) + 1_000_000
    centred = x - x.mean(0)
    covariance = centred.T @ centred / 501
    values, axes = (a[..., ::-1][..., :5] for a in np.linalg.eigh(covariance))
    expected = centred @ axes / np.sqrt(values)
    deviation = ((501 * x - x.sum(0)) ** 2).sum(1)
    table = found.groupby(["vec_id", "component"]).first().reset_index()
    for component, own in table.groupby("component"):
        got, want = own.sort_values("vec_id"), expected[:500, component - 1]
        assert min(np.abs(got.whitened - want).max(), np.abs(got.whitened + want).max()) < 1e-9
        assert got.deviation.tolist() == deviation[:500].tolist()
        assert np.allclose(got.explained, values[component - 1] / np.trace(covariance), rtol=1e-10)
    assert found.identity_error.max() < 1e-9


def test_tables_without_usable_or_varying_vectors(spark, tmp_path):
    for name, rows in {"none": [], "null": [(1, None, "")], "one": [(1, [1.0, 2.0], "")], "equal": [(1, [1.0, 2.0], ""), (2, [1.0, 2.0], "")]}.items():
        write(spark.createDataFrame(rows, SCHEMA), tmp_path / name, "embeddings")
        assert whitened_embeddings(spark, str(tmp_path / name)).collect() == []


def test_too_large_deviation_is_an_error(spark):
    rows = usable(spark.createDataFrame([(1, [1e8]), (2, [-1e8])], "vec_id int, v array<double>"), "v")
    with pytest.raises(Exception, match="does not fit"):
        rows.select(fit(rows, "v").apply(rows.v)).collect()


def test_grid_of_no_vectors():
    import pyarrow as pa

    assert on_grid(pa.array([], pa.list_(pa.float32()))).shape == (0, 0)
