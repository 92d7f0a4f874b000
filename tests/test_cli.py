from reviewlens.__main__ import main


def test_run_writes_the_result(spark, data_root, scratch, capsys):
    out = f"{scratch}/entry"
    main(["run", "top_business_names", f"{data_root}/sf0.001", "--out", out, "--show", "0"])
    assert spark.read.parquet(out).columns == ["rank", "name", "stars"]
