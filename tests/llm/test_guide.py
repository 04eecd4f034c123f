import re
from importlib import resources

from tarnwell.llm.queries import read_dataset


def test_readme_examples_run(spark, data_dir, tmp_path):
    namespace = {
        name: read_dataset(spark, data_dir(0.001), name)
        for name in ("documents", "benchmark")
    }
    namespace |= {"spark": spark, "root": str(tmp_path)}
    readme = (resources.files("tarnwell.llm") / "README.md").read_text(encoding="utf-8")
    for example in re.findall(r"```python\n(.*?)```", readme, flags=re.DOTALL):
        exec(example, namespace)
    assert 0 < namespace["clean"].count() < namespace["documents"].count()
    assert [row.ids[-1] for row in namespace["least_fluent"].collect()] == [50256] * 3
