"""The redemption model: held-out accuracy and one score per member."""

from pitstop import jobs
from pitstop.operators.propensity import redemption_propensity
from pitstop.sources.tables import read_table, read_tables


def test_redemption_propensity_beats_chance_on_held_out_month(spark, tables):
    d = tables("sf0.01")
    scores = jobs.redemption_propensity(spark, d).toPandas()
    members = read_table(spark, d, "members").count()
    assert len(scores) == members and scores.member_id.is_unique
    assert scores.score.between(0, 1).all()
    assert scores.holdout_auc.iloc[0] > 0.55


def test_members_have_no_score_without_a_ledger_to_learn_from(spark, tables):
    members, ledger = read_tables(spark, tables("sf0.001"), "members", "point_transactions")
    scored = redemption_propensity(members, ledger.limit(0))
    assert scored.count() == members.count() == scored.where("score IS NULL").count()
    assert scored.dtypes == redemption_propensity(members, ledger).dtypes
