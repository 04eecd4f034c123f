import re
from pathlib import Path

from tarnwell.jobs.bank import load_dataset


def test_readme_examples_run(spark, data_dir, tmp_path):
    namespace = {
        "spark": spark,
        "root": str(tmp_path),
        "payments": load_dataset(spark, data_dir(0.001), "card_payments"),
        "targets": load_dataset(spark, data_dir(0.001), "account_targets"),
    }
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    for example in re.findall(r"```python\n(.*?)```", readme, flags=re.DOTALL):
        exec(example, namespace)
    assert namespace["store"].read().columns[2:] == [
        "spend_14d",
        "spend_30d",
        "spend_90d",
        "busiest_day",
    ]
    assert namespace["daily"].read().count() == namespace["serving"].read().count() > 0
