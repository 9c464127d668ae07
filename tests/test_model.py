"""The hire-outcome model learns a planted signal and is judged on later applications."""

from __future__ import annotations

import datetime as dt
import random

from talentflow.operators import model


def test_model_learns_planted_channel_signal(spark):
    rng = random.Random(3)
    jobs = [(j, f"Job {j}", rng.choice(["Sales", "Engineering"]), "2022-01-01", dt.datetime(2022, 1, 1))
            for j in range(20)]
    apps, events = [], []
    for a in range(3000):
        channel = rng.choice(["referral", "job_board", "career_site"])
        day = dt.date(2023, 1, 1) + dt.timedelta(days=rng.randint(0, 360))
        apps.append((a, rng.randrange(20), f"c{a}", day.isoformat(), channel))
        hired = rng.random() < (0.7 if channel == "referral" else 0.1)  # the planted signal
        if hired:
            events.append((a, "Hired", (day + dt.timedelta(days=20)).isoformat()))
    jobs_df = spark.createDataFrame(jobs, "job_id long, title string, department string, posted_date string, "
                                          "updated_at timestamp_ntz")
    apps_df = spark.createDataFrame(apps, "application_id long, job_id long, candidate_id string, "
                                          "apply_date string, source string")
    ev_df = spark.createDataFrame(events, "application_id long, new_status string, event_timestamp string")
    scored = model.train_and_score(model.hire_features(apps_df, jobs_df, ev_df)).cache()
    assert scored.count() == 3000
    assert 0.1 < scored.filter("split = 'holdout'").count() / 3000 < 0.3
    assert model.holdout_auc(scored) > 0.75
