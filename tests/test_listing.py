from uuid import uuid4

from pyspark import TaskContext

from tests.support.datasets import collect_sorted_tuples
from touchline.sources.text_files import list_files


def test_lists_single_top_level_folder_in_parallel_bounded_batches(
    spark, tmp_path, monkeypatch
):
    root = tmp_path / "landed"
    log_dir = tmp_path / "log"
    paths = [f"top/day {day}/_deep/.{n}" for day in range(16) for n in range(3)]
    paths += [f"top/flat/{n}" for n in range(2500)]
    for path in [*paths, "beside"]:
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_text(path)
    (root / "top" / "empty").mkdir()
    log_dir.mkdir()
    dataframe_cls = type(spark.range(0))
    map_in_arrow = dataframe_cls.mapInArrow

    def map_in_arrow_spy(df, func, schema):
        def log_batches(batches):
            for batch in func(batches):
                (
                    log_dir
                    / f"{TaskContext.get().partitionId()} {len(batch)} {uuid4()}"
                ).touch()
                yield batch

        return map_in_arrow(df, log_batches, schema)

    with monkeypatch.context() as patch:
        patch.setattr(dataframe_cls, "mapInArrow", map_in_arrow_spy)
        all_files = collect_sorted_tuples(
            list_files(spark, str(root)), "file_path", "size"
        )
    assert sorted(all_files) == sorted((path, len(path)) for path in [*paths, "beside"])
    partition_ids, batch_sizes, _ = zip(
        *(entry.name.split() for entry in log_dir.iterdir())
    )
    assert len(set(partition_ids)) > 1 and max(map(int, batch_sizes)) <= 1000
    filtered_files = collect_sorted_tuples(
        list_files(spark, str(root), ["top", "missing"]), "file_path"
    )
    assert sorted(filtered_files) == sorted((path,) for path in paths)
    assert list_files(spark, str(root), ["missing"]).isEmpty()
