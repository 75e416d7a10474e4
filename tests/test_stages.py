"""Tests for job stage execution."""

import time
from functools import partial

from nightrate.plans.stages import run_each_once


def test_stages_run_sequentially_and_are_skipped_on_rerun(out):
    events = []

    def run_stage(name):
        events.append(name)
        time.sleep(0.2)
        events.append(name)

    for _ in range(2):
        run_each_once(
            out, {name: partial(run_stage, name) for name in "abc"}, side_by_side=False
        )
    assert "".join(events) == "aabbcc"
