"""Tests for the memory usage and histograms of a boosting pass, using random bin codes."""

import pickle
import platform
import subprocess
import sys
from pathlib import Path

import numpy as np
import pytest

from duebook.model.binning import Binning, TrainingBlock, FeatureBundles
from duebook.model.large_boosting import (
    _split_into_chunks,
    _compute_root_histogram_and_loss,
    _update_margins,
)
from duebook.model.trees import ROOT, Tree


def test_boosting_pass_reads_16_bytes_per_row_and_counts_all_training_rows():
    binning = Binning(
        {
            **dict.fromkeys("abcdef", np.arange(254.0)),
            "product": 5,
            "band": 4,
            "month": 13,
            "day": 8,
        }
    )
    bundles = FeatureBundles(binning)
    rng = np.random.default_rng(1)
    n_rows = 100_000
    codes = np.array(
        [
            rng.integers(bin_slice.stop - bin_slice.start, size=n_rows)
            for bin_slice in binning.cells
        ],
        np.uint8,
    )
    block = TrainingBlock(
        0, codes, rng.integers(2, size=n_rows, dtype=np.int8), rng.random(n_rows) < 0.1
    )
    chunks = list(_split_into_chunks(bundles, block))

    expected = np.zeros((2, binning.cells[-1].stop))
    train_mask = ~block.set_aside
    for feature_codes, bin_slice in zip(codes[:, train_mask], binning.cells):
        expected[:, bin_slice] = np.bincount(feature_codes), np.bincount(
            feature_codes, 2 * block.labels[train_mask] - 1
        )
    assert (
        bundles.by_column(
            sum(_compute_root_histogram_and_loss(bundles, chunk)[0] for chunk in chunks)
        ).tolist()
        == expected.tolist()
    )
    assert np.array_equal(bundles.codes(bundles.lines(codes)), codes)
    scored_chunks = [
        _update_margins(bundles, Tree(totals={ROOT: [2, 1]}), 1.0, chunk)
        for chunk in chunks
    ]
    assert len(pickle.dumps(scored_chunks)) < 16.1 * n_rows


@pytest.mark.skipif(
    platform.libc_ver()[0] != "glibc",
    reason="other allocators keep freed memory by other rules",
)
def test_configured_worker_reuses_memory_across_chunks():
    worker_script = """
import resource
from duebook.shipping import settle_worker
settle_worker()
before = resource.getrusage(resource.RUSAGE_SELF).ru_minflt
for part in range(100):
    [bytearray(2**20) for array in range(8)]
print((resource.getrusage(resource.RUSAGE_SELF).ru_minflt - before) * resource.getpagesize())
"""
    faulted_bytes = int(
        subprocess.check_output(
            [sys.executable, "-c", worker_script], cwd=Path(__file__).parents[1]
        )
    )
    assert faulted_bytes < 3 * 8 * 2**20
