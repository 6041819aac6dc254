"""Models learn from stored features."""

from yardstar.plans import models


class Trained(Exception):
    pass


def test_risk_model_joins_its_features_once(spark, sf001, monkeypatch):
    class Classifier:
        def fit(self, train):
            assert "Join" not in train._jdf.queryExecution().optimizedPlan().toString()
            assert train.count() > 0
            raise Trained

    monkeypatch.setattr(models, "_classifier", lambda label: Classifier())
    try:
        models.late_return_risk_model(spark, sf001)
    except Trained:
        return
    raise AssertionError("the model was not trained")
