"""CSV files whose headers differ in names, case, order and repeats."""

from __future__ import annotations

from ledgerhawk.functions.columns import normalise_type, parse_plain_number

RAW = """namedest, TYPE ,Amount,step,nameOrig,oldbalanceOrig,newbalanceOrg,oldbalancedest,newbalancedest,txn_id,amount
M1,cash-out,100,30,C1,150,50,,100,1,0
M2,TRANSFER,7.5,130,C1,0,0,0,0,2,0
"""
OTHER = """txn_id,amount,remark
3,5,no layout
"""


def test_white_space_is_trimmed(spark):
    row = spark.createDataFrame([("\t12.5\n", "\u00a0cash-out\t")], "n string, t string").select(
        parse_plain_number("n").alias("n"), normalise_type("t").alias("t")).first()
    assert (row.n, row.t) == (12.5, "CASH_OUT")
