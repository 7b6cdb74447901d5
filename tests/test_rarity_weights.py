"""Tests for the rarity model's size, which matters because each training step handles it in a single process."""

import math

from cardshelf.models import rarity
from cardshelf.models.training import load_model
from tests.samples import collect_sorted_rows


def test_rare_tokens_are_pruned_without_changing_predictions(
    table, tmp_path, monkeypatch
):
    rows = [
        {
            "id": str(n),
            "name": f"card {n}",
            "text": f"{'abc'[n % 3]} only{n}",
            "rarity": f"rarity {n % 3}",
        }
        for n in range(8000)
    ]
    cards = table("cards", rows)
    predictions = collect_sorted_rows(
        rarity.train_rarity_model(cards, f"{tmp_path}/useful").predictions
    )
    assert load_model(f"{tmp_path}/useful").stages[-2].numFeatures < 100

    monkeypatch.setattr(rarity, "_ERROR_SPAN", math.inf)
    assert (
        collect_sorted_rows(
            rarity.train_rarity_model(cards, f"{tmp_path}/all").predictions
        )
        == predictions
    )
    assert load_model(f"{tmp_path}/all").stages[-2].numFeatures > 5000
