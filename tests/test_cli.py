import os
import tempfile

from pulsegrid.cli import JOBS, main, run


def test_cli_lists_every_job(capsys):
    assert main(["list"]) == 0
    assert capsys.readouterr().out.split() == sorted(JOBS)


def test_cli_run_writes_the_job_result(spark, data_dir):
    out = tempfile.mkdtemp(prefix="pulsegrid-cli-") + "/report"
    n = run(spark, "cpu_mem_run_summary", f"{data_dir}/sf0.001", out, fmt="csv", single_file=True)
    assert n == 1
    files = [f for f in os.listdir(out) if f.startswith("part-")]
    lines = open(f"{out}/{files[0]}").read().splitlines()
    assert lines[0].startswith("cpu_rows,mem_rows,paired_rows") and len(lines) == 2


def _rows(path):
    files = [f for f in os.listdir(path) if f.startswith("part-")]
    return [line for f in files for line in open(f"{path}/{f}", encoding="utf-8").read().splitlines()]


def test_samples_become_reports_from_the_command_line(spark, data_dir, tmp_path, capsys):
    topics, lake, out = (str(tmp_path / n) for n in ("topics", "lake", "report"))
    assert main(["publish", "--tables", f"{data_dir}/sf0.001", "--date", "2026-03-02", "--captured", topics]) == 0
    for consumer in ("cpu_mem", "net_disk"):
        land = ["land", consumer, "--captured", topics, "--sink", lake, "--checkpoint", f"{lake}-{consumer}", "--format", "csv"]
        assert main(land) == 0
        assert main(["report", consumer, "--tables", lake, "--csv", "--out", f"{out}-{consumer}", "--limits", "0", "0"]) == 0
    assert "messages published" in capsys.readouterr().out
    alerts = {line.rsplit(",", 1)[1] for line in _rows(f"{out}-cpu_mem")[1:]}
    assert "High CPU + Memory stress" in alerts
    assert main(["report", "net_disk", "--tables", lake, "--csv", "--out", out, "--size", "60", "--slide", "60"]) == 0
    assert 0 < len(_rows(out)) < len(_rows(f"{out}-net_disk")) / 4


def test_report_without_samples_is_an_error(spark, data_dir, tmp_path, capsys):
    for m in ("net", "disk"):
        spark.read.parquet(f"{data_dir}/sf0.001/{m}_landed.parquet").limit(0).write.parquet(f"{tmp_path}/{m}_landed")
    assert main(["report", "net_disk", "--tables", str(tmp_path), "--out", str(tmp_path / "out")]) == 1
    assert "no net or disk sample" in capsys.readouterr().err
    assert len(_rows(str(tmp_path / "out"))) <= 1
