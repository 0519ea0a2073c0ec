"""Test the query plans of a single slate store update. All downloads are synthetic."""

from slatewright.plans import slate_store
from slatewright.session import materialize
from slatewright.sources.downloads import parse_files
from tests.support.plans import shuffle_columns, spy_on, without_broadcasts
from tests.support.samples import download, make_df


def test_latest_files_are_selected_once_for_all_writes_and_models(
    spark, tmp_path, monkeypatch
):
    session = without_broadcasts(spark)
    write_inputs, fit_inputs = (
        spy_on(monkeypatch, slate_store, name)
        for name in ("whole_records", "fit_slates")
    )
    files_df = make_df(
        session,
        "player_files",
        [download(1, 1), download(2, 1, hour=1), download(3, 2)],
    )
    store = slate_store.SlateStore(session, str(tmp_path))
    store.apply(materialize(parse_files(files_df)), fit=True)
    assert [shuffle_columns(df) for df in write_inputs + fit_inputs] == [[], []]
    assert sorted(
        (row.file_id, row.n_usable) for row in store.index.read().collect()
    ) == [(2, 16), (3, 16)]
