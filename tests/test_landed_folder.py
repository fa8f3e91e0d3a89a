"""Customer CSV files landing in a folder: parsed per file, loaded once, archived after commit."""

import os
import time

from tidewater.plans import customers

# Customer files made up for the test: CRLF endings, a reordered header, a quoted field
# with a comma and a line break, a header-only file and an update in a later file.
FILES = [
    ("c1.csv", 'customer_id,customer_name,mobile_number,email,address,zip_code,age\r\n'
               '001,Ann,+1,a@x,"1 Road, Flat 2",01001,40\r\n002,Bob,+2,b@x,2 Road,02002,\r\n'),
    ("c2.csv", 'customer_id,customer_name,mobile_number,email,address,zip_code,age\r\n'),
    ("c3.csv", 'age,email,customer_id,customer_name,zip_code,address,mobile_number\r\n'
               '41,a2@x,001,Ann B,01001,"3 Road\r\nBack",+1\r\n,c@x,003,Cy,03003,3 Road,+3'),
]


def land(folder):
    os.makedirs(folder, exist_ok=True)
    for i, (name, text) in enumerate(FILES):
        path = os.path.join(folder, name)
        with open(path, "w", newline="") as f:
            f.write(text)
        os.utime(path, (1_700_000_000 + i * 60, 1_700_000_000 + i * 60))


def test_folder_stream_loads_once_and_archives(spark, scratch):
    land(f"{scratch}/landing")
    args = (spark, f"{scratch}/landing", f"{scratch}/table", f"{scratch}/ckpt")
    table = customers.customer_csv_folder_incremental(*args, archive_dir=f"{scratch}/archive",
                                                      max_files_per_trigger=1)
    got = {r["customer_id"]: (r["customer_name"], str(r["effective_date"])) for r in table.collect()}
    assert got == {"001": ("Ann B", "2024-07-02 00:00:00"), "002": ("Bob", "2024-07-01 12:00:00"),
                   "003": ("Cy", "2024-07-02 00:00:00")}
    again = customers.customer_csv_folder_incremental(*args, archive_dir=f"{scratch}/archive")
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, table.collect()))
    # Spark archives a micro-batch's files asynchronously once a later batch commits, so
    # with one file per batch the earlier files are archived within the run.
    deadline = time.time() + 30
    while time.time() < deadline and not any(files for _, _, files in os.walk(f"{scratch}/archive")):
        time.sleep(1)
    assert any(files for _, _, files in os.walk(f"{scratch}/archive"))


def test_folder_stream_compaction_keeps_rows(spark, scratch):
    land(f"{scratch}/landing")
    plain = customers.customer_csv_folder_incremental(spark, f"{scratch}/landing", f"{scratch}/t1", f"{scratch}/c1",
                                                      max_files_per_trigger=1)
    compacted = customers.customer_csv_folder_incremental(spark, f"{scratch}/landing", f"{scratch}/t2",
                                                          f"{scratch}/c2", max_files_per_trigger=1, max_parts=1)
    assert sorted(map(tuple, compacted.collect())) == sorted(map(tuple, plain.collect()))
