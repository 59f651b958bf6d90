"""The SQL surface answers like the DataFrame lookups and reports."""

from railspark import RailTables
from railspark.catalog import register
from railspark.plans import lookups as L
from railspark.plans import reports as R


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_sql_functions_and_views(spark, small_dir):
    names = register(spark, small_dir)
    assert "ticket_details" in names and "ticket" in names
    t = RailTables.load(spark, small_dir)
    email = L.busiest_account(t).first().user_email
    user_id = L.busiest_account(t).first().user_id
    train = L.busiest_train(t).first().travel_train
    seat = L.busiest_seat(t).first().seat_id
    assert _rows(spark.sql("SELECT * FROM user_tickets(:e)", args={"e": email})) == \
        _rows(L.user_tickets(t, email))
    assert _rows(spark.sql("SELECT * FROM travels_by_train(:n)", args={"n": train})) == \
        _rows(L.travels_by_train(t, train))
    assert _rows(spark.sql("SELECT * FROM seat_reservations(:s)", args={"s": seat})) == \
        _rows(L.seat_reservations(t, seat))
    assert _rows(spark.sql("SELECT * FROM paid_tickets(:u)", args={"u": user_id})) == \
        _rows(L.paid_tickets(t, user_id))
    balance = spark.sql("SELECT user_balance_of(:e) AS b", args={"e": email}).first().b
    assert balance == L.user_balance(t, email).first().user_balance
    assert spark.sql("SELECT user_balance_of('nobody@example.invalid') AS b").first().b is None
    filtered = spark.sql("SELECT * FROM travel_revenue WHERE tickets_sold > 3")
    assert _rows(filtered) == _rows(R.travel_revenue(t).filter("tickets_sold > 3"))
