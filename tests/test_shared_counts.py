from ratecraft.operators import profile
from ratecraft.plans import profile_queries


def test_top_values_count_the_table_once(spark, data_root, monkeypatch):
    passes, long_values = [], profile.long_values
    monkeypatch.setattr(profile, "long_values", lambda *args: passes.append(1) or long_values(*args))
    top = profile_queries.value_counts(spark, f"{data_root}/sf0.001")
    assert top.where("rank = 1").count() > 10 and len(passes) == 1
