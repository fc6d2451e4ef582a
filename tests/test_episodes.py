from carelake.operators import analyses, evaluation
from carelake.plans.layers import Layers


def test_episodes_match_union_find(spark, sf001):
    readmits = Layers(spark, sf001).readmissions
    got = {r.encounter_id: r for r in analyses.readmission_episodes(readmits).collect()}
    rows = readmits.select("index_encounter_id", "index_admission_date", "readmit_encounter_id").collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in rows:
        if r.readmit_encounter_id:
            parent[find(r.index_encounter_id)] = find(r.readmit_encounter_id)
    dates = {r.index_encounter_id: r.index_admission_date for r in rows}
    groups = {}
    for node in parent:
        groups.setdefault(find(node), []).append(node)
    want = {}
    for members in groups.values():
        if len(members) < 2:
            continue
        order = sorted(members, key=lambda m: (dates[m] is None, dates[m], m))
        for pos, m in enumerate(order, start=1):
            want[m] = (order[0], len(members), pos)
    assert {k: (v.episode_id, v.episode_size, v.position) for k, v in got.items()} == want
    assert len(want) > 0


def test_judge_with_model_isolates_errors(spark):
    answers = spark.createDataFrame(
        [("A1", "r", "q", "42", "42"), ("A2", "r", "q", "42", "boom")],
        "answer_id string, run_id string, question string, expected_answer string, actual_answer string")

    def stub(system, user, max_tokens, temperature):
        # A made-up stand-in for a model endpoint.
        if "boom" in user:
            raise RuntimeError("model unavailable")
        return "Yes."
    got = {r.answer_id: r.judge_reply for r in evaluation.judge_with_model(answers, stub).collect()}
    assert got["A1"] == "Yes." and got["A2"].startswith("Error:")
