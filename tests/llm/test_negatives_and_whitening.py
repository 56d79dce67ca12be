"""Hard negatives and whitening against plain NumPy on small rows."""

import numpy as np
import pytest

from roadwatch.llm import negatives, whitening


def _plain_negatives(rows, is_anchor):
    """Every pair scored in Python."""
    rows = [r for r in rows if None not in r and r[2] and None not in r[2]]
    out = set()
    for a, label, vector in (r for r in rows if is_anchor(r[0])):
        score = {i: sum(x * y for x, y in zip(vector, v)) for i, _, v in rows if len(v) == len(vector)}
        ranked = [(i, lab) for i, lab, _ in sorted(rows, key=lambda r: (-score.get(r[0], 0), r[0])) if i in score]
        for p in [i for i, lab in ranked if lab == label and i != a][:5]:
            near = [i for i, lab in ranked if lab != label and 50 * score[p] <= 100 * score[i] <= 95 * score[p]]
            out |= {(a, p, k + 1, n, score[p], score[n]) for k, n in enumerate(near[:3])}
    return out


@pytest.mark.parametrize("small", [False, True])
def test_negatives_equal_a_plain_search(spark, monkeypatch, small):
    if small:  # many blocks of few anchors, few pairs at once
        monkeypatch.setattr(negatives, "BLOCK_ENTRIES", 60)
        monkeypatch.setattr(negatives, "PAIR_ROWS", 7)
        monkeypatch.setattr(negatives, "PAIR_ANCHORS", 3)
        monkeypatch.setattr(negatives, "SMALL_SHARE", 40)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 19)) * 60
    rows = [(i, int(rng.integers(3)), [int(x) for x in centres[rng.integers(6)] + rng.normal(size=19) * 30]) for i in range(180)]
    rows += [(200 + i, i % 3, rows[5][2]) for i in range(12)]  # equal vectors: ties go by id
    rows += [(300, None, rows[0][2]), (301, 1, None), (302, 1, []), (303, 1, [1, None]), (None, 1, rows[0][2]), (310, 1, [5, 7]), (311, 2, [5, 5]), (320, 0, [0] * 19)]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, label int, embedding array<long>, score string")
    found = negatives.mine_negatives(frame, "id % 10 = 0").collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == _plain_negatives(rows, lambda i: i % 10 == 0)


def test_large_scores_stay_exact_and_an_empty_table_gives_no_rows(spark):
    big = 2**29 + 1
    rows = [(0, 1, [big, big]), (1, 1, [big, big]), (2, 2, [big - 2**26, big]), (3, 2, [big - 2**26, big - 1])]
    frame = spark.createDataFrame(rows, "vec_id long, label int, embedding array<long>")
    assert {tuple(r) for r in negatives.mine_negatives(frame, "id = 0").collect()} == _plain_negatives(rows, lambda i: i == 0)
    assert negatives.mine_negatives(frame.where("false"), "id = 0").count() == 0


def test_bounds_hold_for_every_level():
    rng = np.random.default_rng(3)
    vectors = rng.integers(-500, 500, (40, 21))
    exact = vectors @ vectors.T
    for means, deviations in negatives._levels(negatives.summarise(vectors), 21):
        assert (means @ means.T - deviations @ deviations.T <= exact).all()
        assert (exact <= means @ means.T + deviations @ deviations.T).all()


def test_components_of_a_matrix_with_fewer_dimensions_than_columns():
    rng = np.random.default_rng(8)
    base = rng.normal(size=(9, 5)) * 10.0 ** np.arange(0, 5)
    values, axes = whitening.jacobi_components(whitening.pivoted_cholesky(base @ base.T))
    assert len(values) == 5
    assert np.allclose(axes.T @ axes, np.eye(5), atol=1e-12)
    assert np.allclose((axes * values) @ axes.T, base @ base.T, rtol=1e-10)
    assert np.allclose(np.sqrt(values), np.linalg.svd(base, compute_uv=False), rtol=1e-10)


def test_whitened_vectors_equal_numpy(spark):
    rng = np.random.default_rng(6)
    vectors = (rng.normal(size=(300, 11)) @ rng.normal(size=(11, 11)) * 200 + 100_000).astype(int)
    vectors[-20:] = vectors[0]
    rows = [(i, v) for i, v in enumerate(vectors.tolist())]
    odd = [(900, None), (901, []), (902, [1, None]), (903, [1, 2])]
    frame = spark.createDataFrame([(i, v, 1.0) for i, v in rows + odd], "vec_id long, embedding array<long>, whitened double")
    found = whitening.whiten(frame, components=4).toPandas().sort_values(["vec_id", "component"])
    assert found.vec_id.tolist() == [i for i in range(300) for _ in range(4)]
    centred = vectors - vectors.mean(axis=0)
    covariance = centred.T @ centred / 300
    values, axes = (x[..., ::-1] for x in np.linalg.eigh(covariance))
    expected = centred @ axes[:, :4] / np.sqrt(values[:4])
    got = found.whitened.to_numpy().reshape(300, 4)
    assert np.allclose(got * np.sign((got * expected).sum(axis=0)), expected, atol=1e-9)
    assert np.allclose(found.explained[:4], values[:4] / np.trace(covariance))
    deviation = ((300 * vectors - vectors.sum(axis=0)) ** 2).sum(axis=1)
    assert [int(d) for d in found.deviation[::4]] == deviation.tolist()
    assert found.identity_error.max() < 1e-9


def test_whitening_without_spread_gives_no_rows(spark):
    same = spark.createDataFrame([(i, [5, 6]) for i in range(4)], "vec_id long, embedding array<long>")
    assert whitening.whiten(same).count() == 0
    assert whitening.whiten(same.where("false")).count() == 0
    line = spark.createDataFrame([(i, [i, 2 * i, 7]) for i in range(4)], "vec_id long, embedding array<long>")
    assert {r.component for r in whitening.whiten(line).collect()} == {1}
