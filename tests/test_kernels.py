import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from grainline.features import SERVING_PROFILE, SILVER_PROFILE, FeatureProfile
from grainline.kernels import filters, texture, trees, votes
from tests import brute_force
from tests.picture_files import noise


def image_strategy(min_side: int):
    sides = st.integers(min_side, 12)
    return arrays(np.uint8, st.tuples(sides, sides, st.sampled_from([1, 3, 4])))


def compute_texture_features(
    samples: np.ndarray, profile: FeatureProfile
) -> dict[str, float]:
    gray = filters.to_gray(samples, 255, profile.blend_alpha)
    return dict(
        zip(
            profile.names,
            texture.compute_feature_vectors(gray[None], profile)[0],
            strict=True,
        )
    )


@settings(max_examples=60, deadline=None, derandomize=True, database=None)
@given(image_strategy(min_side=2))
def test_silver_features_match_brute_force(samples):
    assert compute_texture_features(samples, SILVER_PROFILE) == pytest.approx(
        brute_force.silver_features(samples), rel=1e-9, abs=1e-9
    )


@settings(max_examples=60, deadline=None, derandomize=True, database=None)
@given(image_strategy(min_side=1))
def test_serving_features_match_brute_force(samples):
    assert compute_texture_features(samples, SERVING_PROFILE) == pytest.approx(
        brute_force.serving_features(samples), rel=1e-9, abs=1e-9
    )


def test_multi_block_image_features_match_brute_force():
    samples = noise(190, 200) // 40
    assert compute_texture_features(samples, SILVER_PROFILE) == pytest.approx(
        brute_force.silver_features(samples), rel=1e-9, abs=1e-9
    )


def test_texture_matches_haralick_example():
    levels = np.array(
        [[[0, 0, 1, 1], [0, 0, 1, 1], [0, 2, 2, 2], [2, 2, 3, 3]]], np.uint8
    )
    at_0_degrees = texture.texture(levels).reshape(6, 4)[:, 0]
    assert at_0_degrees == pytest.approx(
        [14 / 24, 10 / 24, 19.4 / 24, 84 / 576, 84**0.5 / 24, 431 / 599]
    )


def test_quantization_rounds_half_to_even():
    levels = filters.quantize_gray_levels(np.arange(11).reshape(1, 1, 11) / 255)
    assert levels.ravel().tolist() == [0, 26, 51, 76, 102, 128, 153, 178, 204, 230, 255]


def test_batched_features_exactly_match_single_image_features():
    batch = np.stack([noise(17, 23, seed=seed)[:, :, 0] / 255 for seed in range(9)])
    for profile in (SILVER_PROFILE, SERVING_PROFILE):
        unbatched_features = np.vstack(
            [texture.compute_feature_vectors(image[None], profile) for image in batch]
        )
        assert np.array_equal(
            texture.compute_feature_vectors(batch, profile), unbatched_features
        )


def test_narrowed_profile_computes_only_required_filter_images():
    narrowed_profile = SERVING_PROFILE.narrowed_to(["sobel_std", "not_a_feature"])
    all_features = compute_texture_features(noise(6, 7), SERVING_PROFILE)
    assert compute_texture_features(noise(6, 7), narrowed_profile) == {
        name: all_features[name] for name in ("sobel_mean", "sobel_std")
    }


def fit_and_predict_proba(train_bins, labels, test_bins, num_trees, max_depth=30):
    forest = trees.grow_forest(
        train_bins, labels, num_trees, max_depth, np.random.default_rng(1)
    )
    return trees.sum_leaf_shares(test_bins, *forest) / num_trees


def test_forest_learns_xor_interaction():
    values = np.random.default_rng(0).random((900, 4))
    labels = ((values[:, 0] > 0.5) ^ (values[:, 1] > 0.5)).astype(int)
    bins = trees.assign_bins(values, trees.quantile_edges(values[:600], 32))
    assert (
        np.mean(
            (fit_and_predict_proba(bins[:600], labels[:600], bins[600:], 300) > 0.5)
            == labels[600:]
        )
        > 0.9
    )


def test_forest_separates_rare_class():
    labels = (np.arange(120_000) < 12).astype(int)
    bins = trees.assign_bins(labels[:, None], trees.quantile_edges(labels[:, None], 32))
    assert np.array_equal(fit_and_predict_proba(bins, labels, bins, 3) > 0.5, labels)


@pytest.mark.parametrize(
    ("informative", "max_depth"),
    [(0, 30), (1, 0)],
    ids=["constant features", "no depth"],
)
def test_trees_without_splits_predict_class_prior(informative, max_depth):
    labels = (np.arange(360) % 4 == 1).astype(int)
    bins = (informative * labels[:, None]).astype(np.uint8)
    assert fit_and_predict_proba(
        bins, labels, bins[:40], 50, max_depth
    ) == pytest.approx(0.25, abs=0.02)


def fit_random_label_forest(
    num_features, num_bins, num_trees, max_depth=30, positive_share=0.5
):
    rng = np.random.default_rng(num_trees)
    bins = rng.integers(num_bins, size=(500, num_features), dtype=np.uint8)
    return trees.grow_forest(
        bins, (rng.random(500) < positive_share).astype(int), num_trees, max_depth, rng
    )


@pytest.mark.parametrize("num_rows", [0, 1, 65, 2048, 4200])
def test_majority_votes_match_per_row_traversal(num_rows):
    forests = [
        fit_random_label_forest(9, 32, 120),
        fit_random_label_forest(9, 32, 2),
        fit_random_label_forest(9, 2, 31),
        fit_random_label_forest(1, 32, 40),
        fit_random_label_forest(9, 32, 10, max_depth=0),
        fit_random_label_forest(9, 32, 11, max_depth=4),
        fit_random_label_forest(9, 32, 5, positive_share=0),
        fit_random_label_forest(9, 32, 6, positive_share=1),
        fit_random_label_forest(9, 32, 300, positive_share=0.9),
    ]
    test_bins = np.random.default_rng(0).integers(
        32, size=(num_rows, 9), dtype=np.uint8
    )
    expected = [
        2 * trees.sum_leaf_shares(test_bins, *forest) > len(forest[0])
        for forest in forests
    ]
    assert np.array_equal(votes.majority_votes(test_bins, forests), expected)


def test_only_close_votes_fall_back_to_per_row_traversal(monkeypatch):
    traversed_row_counts = []
    original_sum_leaf_shares = trees.sum_leaf_shares
    monkeypatch.setattr(
        votes,
        "sum_leaf_shares",
        lambda rows, *forest: traversed_row_counts.append(len(rows))
        or original_sum_leaf_shares(rows, *forest),
    )
    test_bins = np.random.default_rng(0).integers(32, size=(5000, 9), dtype=np.uint8)
    assert (
        0.1
        < votes.majority_votes(test_bins, [fit_random_label_forest(9, 32, 120)]).mean()
        < 0.9
    )
    assert sum(traversed_row_counts) < len(test_bins) / 10
