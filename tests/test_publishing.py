"""Only tables that pass are published, and held ones keep their last version."""

import os
import re
from collections import defaultdict

from test_bruteforce import current_values, java_like

from cellvet.jobs.publishing import publish_checked_tables
from cellvet.operators.folders import latest_attempts
from cellvet.plans.campaign import load_campaigns
from cellvet.sources.cells import default_catalog


def test_held_tables_keep_their_last_version(spark, sf_small, scratch_dir):
    cat = default_catalog(sf_small)
    shares, n_rows = defaultdict(dict), {}
    for table, export in cat.tables.items():
        keys, values = current_values(os.path.join(sf_small, f"{export}.parquet"))
        n_rows[table] = len(keys)
        for camp in load_campaigns(cat.docs(spark))[0]:
            failing = defaultdict(set)
            for c in camp.checks if camp.table == table else ():
                for key in keys:
                    value = values.get((key, c.field))
                    fits = value is not None and re.fullmatch(java_like(c.regex), value)
                    if not fits or c.kind == "regexWhere" and not any(values.get((key, f)) == v for f, v in c.where):
                        failing[c.check_id].add(key)
            shares[table] |= {f"{camp.path}#{i}": len(rows) / len(keys) for i, rows in failing.items()}
    folder = f"{scratch_dir}/published"

    def publish(allowed):
        got = publish_checked_tables(spark, sf_small, folder, f"{scratch_dir}/results", allowed).collect()
        assert len(got) == 3
        for r in got:
            assert r.blocking == sorted(name for name, share in shares[r.table_name].items() if share > allowed)
            assert (r.status, r.n_rows) == ("held" if r.blocking else "published", n_rows[r.table_name])
        return latest_attempts(spark, folder)

    first = publish(1.0)
    assert {name: spark.read.parquet(path).count() for name, path in first.items()} == {cat.tables[t]: n for t, n in n_rows.items()}
    second = publish(0.65)
    held = {cat.tables[t] for t, found in shares.items() if max(found.values()) > 0.65}
    assert held and {name for name in first if first[name] == second[name]} == held
