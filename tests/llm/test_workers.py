"""Functions of the subpackage run on workers that can't import it."""

import os
import subprocess
import sys
import textwrap

REPO = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

SCRIPT = textwrap.dedent(f"""
    import sys, tempfile
    sys.path.insert(0, {REPO!r})
    from roadlake.session import build_session
    from roadlake.llm import byte_pairs, prefixes, runs, toxicity
    spark = build_session("workers", master="local[2]",
                          conf={{"spark.sql.shuffle.partitions": "2", "spark.checkpoint.dir": tempfile.mkdtemp()}})
    # Made-up labels: every third text holds the one insult.
    docs = spark.range(300).selectExpr("id as doc_id", "if(id % 3 = 0, 'you nitwit ', 'well met ') || id as text")
    model = toxicity.train(docs, docs.selectExpr("doc_id", "int(doc_id % 3 = 0) as toxic"))
    assert toxicity.with_toxicity(docs, model).where("(score > 0.3) != (doc_id % 3 = 0)").count() == 0
    assert byte_pairs.decode(byte_pairs.encode(docs)).count() == runs.collapse_runs(docs).count() == 300
    turns = docs.selectExpr("doc_id % 9 as conv_id", "doc_id as turn", "'user' as role", "text")
    assert prefixes.prefix_tree(turns).where("n_convs = 9").count() == 1
    print("ok")
""")


def test_functions_are_shipped_with_the_job(tmp_path):
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    out = subprocess.run([sys.executable, "-c", SCRIPT], cwd=tmp_path, env=env, capture_output=True, text=True, timeout=600)
    assert out.returncode == 0 and out.stdout.strip().endswith("ok"), out.stderr[-3000:]
