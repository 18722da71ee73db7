"""Edge-case rows added to the sample tables. All are synthetic and intentionally malformed."""

from datetime import datetime

from tests.support.builders import (
    make_document,
    make_fuel_line,
    make_item_line,
    make_payment,
    make_revision,
    make_ticket,
)

EDGE_CASE_SITE = "Süd/Ost 7%=*"

_DATES = [
    None,
    "",
    " 2024-03-01T12:00:00Z",
    "03/01/2024 12:00",
    "2024-02-30T12:00:00Z",
    "2024-3-1",
    "2024-03-01",
    "2024-03-01T24:00:00Z",
    "2024-03-01T12:00:00",
    "2024-03-01T12:00:00+25:00",
    "2024-03-01T17:30:00+05:30",
    "2024-03-10T02:30:00-05:00",
    "2024-03-15T12:00:00Z\n",
    "2000-01-01T00:00:00Z",
    "2031-01-01T00:00:00Z",
    "null",
    "😀😀😀😀😀😀😀😀😀😀😀",
]
_LINES = [
    None,
    make_item_line("A", qty=None, total=None, dept=(None, None), cat=(None, None)),
    make_item_line(
        "", qty=0.0, total=0.0, dept=("", ""), cat=None, desc='say "hi",\r\nbye'
    ),
    make_item_line("～", qty=-2.25, total=-4.5, kind=None),
    make_item_line(
        "😀", qty=-2.25, total=-4.5, discounts=[None, (None, 0.5), ("club", None)]
    ),
    make_fuel_line(None, None, 5.0),
    make_fuel_line("UNL", 0.0, 0.0, discounts=[]),
    make_fuel_line(
        "UNL", 3.0, 9.0, discounts=[("club", 0.25), ("club", 0.5), ("other", -0.1)]
    ),
]
_PAYMENTS = [
    None,
    make_payment(None, "unpaid"),
    make_payment("Change", "changed"),
    make_payment("CHANGE"),
    make_payment("", ""),
    make_payment("DEBIT", "card"),
]

DOCUMENTS = [
    *(
        make_document(
            date, site=EDGE_CASE_SITE, items=_LINES, pays=_PAYMENTS, seq=i * 3
        )
        for i, date in enumerate(_DATES)
    ),
    *(
        make_document(
            site=EDGE_CASE_SITE,
            kind=kind,
            items=_LINES,
            pays=_PAYMENTS,
            total=-3.0,
            wait=-1.0,
            cashier=None,
            seq=6,
        )
        for kind in (None, "", "void", "VOID", "refund sale", "refund network sale")
    ),
    *(
        make_document(site="far", seq=seq, items=[], pays=[])
        for seq in (-(2**62), -1, 0, 2**18, 2**18 + 2, 2**45)
    ),
    *(
        make_document("2024-03-15T12:00:00Z", site="cancels", total=total, wait=None)
        for total in (0.1, 0.2, -0.3)
    ),
    *(
        make_document(
            site="wide", items=[make_item_line(f"w{n}") for n in range(start, 300, 2)]
        )
        for start in (0, 1)
    ),
    make_document(site="empty") | {"trans": None},
    make_document(site="empty") | {"trans": {}},
    make_document(site="empty", doc_id=-5, total=None, cashier=""),
    make_document(site="moves", doc_id=-6),
    make_document(site="moves", doc_id=-7),
]

_MARCH = datetime(2024, 3, 2)
_APRIL = datetime(2024, 4, 9)
_REDELIVERED = make_revision(
    -6, _APRIL, make_ticket("2023-12-24T10:00:00Z", total=7.0), site="moved"
)
REVISIONS = [
    make_revision(-5, _MARCH, None, site="empty"),
    make_revision(-5, _APRIL, {}, site="empty"),
    make_revision(-6, _MARCH, make_ticket(total=5.0), site="moves"),
    _REDELIVERED,
    _REDELIVERED,
    make_revision(-7, _APRIL, make_ticket(total=2.0), revision_id=-2, site="moves"),
    make_revision(-7, _APRIL, None, revision_id=-1, site="moves"),
    make_revision(-8, _MARCH, None),
    make_revision(-9, _MARCH, make_ticket(None, None, total=None)),
]

_BODIES = [
    None,
    "",
    " \n",
    "null",
    "[]",
    "7",
    "{}",
    '{"trans": null}',
    '{"trans": "pending"}',
    '{"trans": [{"type": "sale"}]}',
    '[{"trans": {}}]',
    '{"trans": {}}',
    ' {"trans": {}}\r\n',
    '{"trans": {}} and more',
    '{"trans": {}},{"trans": {}}',
    '{"trans": {}}, 1]',
    '{"trans": {"type": "sa',
    "{'trans': {}}",
    '{"trans": {"trValue": {"trTotWTax": NaN}}}',
    '{"trans": {"type": "two\nlines"}}',
    '{"Trans": {"type": "sale"}}',
    '{"trans": {"type": "void", "type": "sale", "Type": "x", "a.b": {"c[]": [[1], [true]]}}}',
    '{"trans": {"type": 12, "trHeader": {"date": 1.5, "cashier": {"value": true}, "duration": "1e3"}}}',
    '{"trans": {"type": {"a": 1}, "trHeader": {"cashier": "Ann", "duration": 1e3, "trTickNum": {"trSeq": "12"}}}}',
    '{"trans": {"type": "\\u00e9\\"\\n", "trHeader": {"duration": " 5", "trTickNum": {"trSeq": 1.5}}}}',
    '{"trans": {"trHeader": {"duration": true, "trTickNum": {"trSeq": 99999999999999999999}}, "trValue": []}}',
    '{"trans": {"trValue": {"trTotWTax": "12,50"}, "trLines": {"trLine": "none"}, "trPaylines": {"trPayline": {}}}}',
    '{"trans": {"trLines": {"trLine": [null, 5, [], {"trlQty": "-2.5", "trloPPGDisc": {"PPGTotDisc": "0.5"}}]}}}',
    '{"trans": {"trLines": {"trLine": {"type": "postFuel", "trlLineTot": "-8", "trlFuel": {"fuelVolume": "N/A"}}}}}',
    '{"trans": {"type": 1e3, "trHeader": {"date": 12.0, "cashier": {"value": -25e20}, "trTickNum": {"trSeq": 1e10}}}}',
    '{"trans": {"type": %s, "trValue": {"trTotWTax": 0.%s}}}' % ("7" * 40, "25" * 600),
    '{"trans": {"type": "sale", "%s": 1, "serial": %s}}' % ("n" * 60_000, "9" * 1_200),
    '{"trans": {"type": "sale", "nest": %s}}'
    % ('{"in": ' * 20 + "[1.5, 2]" + "}" * 20),
    '{"trans": {"type": "sale", "note": "%s"' % ("cut " * 20_000),
    '{"a.b": 1, "a": {"b": 2}, "c[]": 3, "c": [4], "": {"": null}, "_rest": {"_rest": 0.30000000000000004}}',
]
MESSAGES = 2 * [
    {
        "msg_id": -1 - i,
        "site_id": EDGE_CASE_SITE,
        "received_at": datetime(2024, 3, 1 + i % 31),
        "body": body,
    }
    for i, body in enumerate(_BODIES)
]

_HEADER = "QtySold,Discount,TotCustCount,Day,IndoorCustCount"
_SHEET_LINES = [
    "\N{BOM}" + _HEADER,
    '"1","2.5","3","Mon, ""early""","4"',
    "1,2,3, Monday ,4",
    "1,2,3,Mo\rday,4",
    '1,2,3,Mon"day,4',
    "1,2,3,\\N,4",
    "#1,2,3,Monday,4",
    "-1,-0.5,007,null,-2147483648",
    "",
    " ",
    _HEADER,
    "1,2,3,Monday",
    "1,2,3,Monday,4,",
    '1,2,3,"Monday,4',
    '1,2,3,"",4',
    ",,,,",
    "1,.5,3,Monday,4",
    "1.0,2,3,Monday,4",
    "+1,2,3,Monday,4",
    "1,2,2147483648,Monday,4",
    "1,2,3,Monday,4 ",
    "١,2,3,Monday,4",
]
SHEETS = [
    {"sheet_id": -1 - i, "site_id": EDGE_CASE_SITE, "csv_text": text}
    for i, text in enumerate(
        [None, "", _HEADER, "\n".join(_SHEET_LINES), "\r\n".join(_SHEET_LINES) + "\r\n"]
    )
]


def _make_observation(row_id, site, qty, discount, day):
    counts = {"TotCustCount": 40 + row_id % 7, "IndoorCustCount": 20 + row_id % 5}
    return {
        "row_id": row_id,
        "site_id": site,
        "QtySold": qty,
        "Discount": discount,
        "Day": day,
        **counts,
    }


HISTORY = [
    _make_observation(-1, "unknown", None, 5.0, "Never"),
    _make_observation(-2, "unknown", None, None, "Monday"),
    _make_observation(-3, "unknown", None, 5.0, None),
    _make_observation(-4, "few", 10, 5.0, ""),
    *(
        _make_observation(
            -10 - i, "no discounts", 10 + i, 0.0, ("Monday", "Sunday")[i % 2]
        )
        for i in range(12)
    ),
]

ROWS_BY_TABLE = {
    "pos_transactions": DOCUMENTS,
    "pos_revisions": REVISIONS,
    "pos_raw_feed": MESSAGES,
    "demand_sheets": SHEETS,
    "demand_history": HISTORY,
}
