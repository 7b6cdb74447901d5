"""Tests for the cost model's size, since each training iteration handles the whole model in one process."""

from cardshelf.models import cost
from cardshelf.models.training import load_model, rules_features


def test_weight_count_does_not_exceed_feature_count(table, tmp_path):
    rows = [
        {"name": f"card {n}", "text": f"word{n % 20}", "cmc": float(n % 20)}
        for n in range(400)
    ]
    metrics = cost.train_cost_model(table("cards", rows), str(tmp_path)).quality
    assert load_model(str(tmp_path)).stages[-1].numFeatures <= 20 + len(
        rules_features()
    )
    assert metrics.model < 0.2 * metrics.baseline


def test_learns_rare_word_weight_when_errors_exceed_assumed_range(
    table, tmp_path, monkeypatch
):
    rows = [
        {
            "name": f"card {n}",
            "text": "dear" if n < 2 else "mean",
            "cmc": 20.0 * (n < 2),
        }
        for n in range(200)
    ]
    cards_df = table("cards", rows)
    training_df = cost._build_features(cards_df).join(
        cards_df.select("name", "cmc"), "name"
    )
    monkeypatch.setattr(cost, "PLAUSIBLE_COSTS", (0, 0.06))
    model = cost._fit(training_df, ["text_size"], str(tmp_path))
    assert model.transform(training_df).filter("prediction > 15").count() == 2
