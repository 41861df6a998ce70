"""An in-memory stand-in for the remote request API, for tests of the paged
scan.  Its records are made up for the test.  Behaviour is chosen per slice
start through a script file in the source's folder (the ``url``): how many
rows each day holds, and the failures to return before serving."""

from __future__ import annotations

import json
import os

SCRIPT_FILE = "script.json"


def records(n: int, day: str) -> list[dict]:
    return [{"unique_key": f"{day}-{i:06d}", "created_date": f"{day}T00:00:{i % 60:02d}.000",
             "status": "Open"} for i in range(n)]


def transport(url: str, params: dict, headers: dict, timeout: float):
    with open(os.path.join(url, SCRIPT_FILE)) as fh:
        script = json.load(fh)
    start, end = params["$where"].split("'")[1], params["$where"].split("'")[3]
    day = start[:10]
    plan = script.get(day, {})
    # Slices may start on the same day and run side by side, so each has its own file.
    calls_file = os.path.join(url, f"calls-{start.replace(':', '')}-{params['$offset']}")
    calls = int(open(calls_file).read()) if os.path.exists(calls_file) else 0
    with open(calls_file, "w") as fh:
        fh.write(str(calls + 1))
    failures = plan.get("fail", [])
    if calls < len(failures):
        status = failures[calls]
        if status == "timeout":
            raise TimeoutError("timed out")
        return status, "{}"
    rows = [r for r in records(plan.get("rows", 0), day) if start <= r["created_date"] < end]
    offset, limit = int(params["$offset"]), int(params["$limit"])
    return 200, json.dumps(rows[offset:offset + limit])
