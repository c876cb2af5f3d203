"""Numbering and global positions stay exact when tasks fail and are retried."""

from __future__ import annotations

import json
import os
import subprocess
import sys


def test_results_survive_task_retries(tmp_path):
    folder = tmp_path / "lines"
    folder.mkdir()
    (folder / "a.txt").write_text("".join(f"a{i}\n" for i in range(3000)))
    (folder / "b.txt").write_text("".join(f"b{i}\n" for i in range(1000)))
    here = os.path.dirname(os.path.abspath(__file__))
    env = dict(os.environ, PYTHONPATH=os.pathsep.join([os.path.dirname(here), os.environ.get("PYTHONPATH", "")]))
    done = subprocess.run(
        [sys.executable, os.path.join(here, "retry_job.py"), str(folder)],
        capture_output=True, text=True, timeout=600, env=env, check=True,
    )
    result = json.loads(done.stdout.strip().splitlines()[-1])
    want_lines = [f"a{i}" for i in range(3000)] + [f"b{i}" for i in range(1000)]
    assert sorted(map(tuple, result["lines"])) == [(i + 1, v) for i, v in enumerate(want_lines)]
    want_rows = sorted(((i % 3, i * 7919 % 1000) for i in range(2000)), key=lambda r: (r[0], -r[1]))
    got = sorted(map(tuple, result["positions"]))
    assert [p for p, _, _ in got] == list(range(1, 2001))
    assert [(g, k) for _, g, k in got] == want_rows
    edges = sorted({(f"p{i % 50}", f"p{i * 13 % 50}") for i in range(400)})
    outdeg = {s: sum(1 for e in edges if e[0] == s) for s, _ in edges}
    ranks = {s: 1.0 for s, _ in edges}
    for _ in range(4):
        incoming: dict[str, float] = {}
        for s, d in edges:
            if s in ranks:
                incoming[d] = incoming.get(d, 0.0) + ranks[s] / outdeg[s]
        ranks = {p: 0.15 + 0.85 * v for p, v in incoming.items()}
    assert result["ranks"].keys() == ranks.keys()
    assert all(abs(result["ranks"][p] - ranks[p]) < 1e-9 for p in ranks)
