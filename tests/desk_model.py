"""Sequential reference implementation of the desk procedures, used to verify the batch jobs."""

from __future__ import annotations

import pyarrow.parquet as pq

from lendwright import Warehouse
from lendwright.circulation.desk import DESK_OUTCOMES
from tests.support import assert_rows


def _within_length_limit(*texts: str | None) -> bool:
    return all(len((text or "").rstrip(" ")) <= 10 for text in texts)


class DeskModel:
    def __init__(self, data_dir: str):
        def read_rows(name: str) -> list[tuple]:
            table = pq.read_table(f"{data_dir}/{name}.parquet")
            return [tuple(row.values()) for row in table.to_pylist()]

        self.requests = sorted(read_rows("desk_requests"))
        self.status = {book[0]: book[4] for book in read_rows("books")}
        self.loans = {loan[0]: loan for loan in read_rows("issued_status")}
        self.returns = read_rows("return_status")
        self.members = {None, *(member[0] for member in read_rows("members"))}
        self.employees = {None, *(employee[0] for employee in read_rows("employees"))}
        self.used_ids = {None, *self.loans}
        self.outcomes: dict[int, str] = {}

    def apply(self, only_kind: str | None = None) -> DeskModel:
        for (
            seq,
            requested_at,
            kind,
            issued_id,
            member_id,
            isbn,
            emp_id,
            return_id,
            quality,
        ) in self.requests:
            if only_kind not in (None, kind):
                continue
            if kind == "issue":
                self.outcomes[seq] = self._issue(
                    requested_at.date(), issued_id, member_id, isbn, emp_id
                )
            elif kind == "return":
                self.outcomes[seq] = self._return(
                    requested_at.date(), return_id, issued_id, quality
                )
            else:
                self.outcomes[seq] = "ignored"
        return self

    def assert_equals(self, warehouse: Warehouse) -> None:
        assert_rows(
            warehouse.read(DESK_OUTCOMES), self.outcomes.items(), "seq", "outcome"
        )
        assert_rows(warehouse.read("books"), self.status.items(), "isbn", "status")
        assert_rows(warehouse.read("issued_status"), self.loans.values())
        assert_rows(warehouse.read("return_status"), self.returns)

    def _issue(self, issued_date, issued_id, member_id, isbn, emp_id) -> str:
        is_valid_id = issued_id not in self.used_ids and _within_length_limit(issued_id)
        self.used_ids.add(issued_id)
        if self.status.get(isbn) != "yes":
            return "unavailable"
        if not (is_valid_id and member_id in self.members and emp_id in self.employees):
            return "rejected"
        self.loans[issued_id] = (issued_id, member_id, None, issued_date, isbn, emp_id)
        self.status[isbn] = "no"
        return "issued"

    def _return(self, return_date, return_id, issued_id, quality) -> str:
        if not _within_length_limit(return_id, issued_id, quality):
            return "rejected"
        self.returns.append((return_id, issued_id, None, return_date, None, quality))
        if issued_id not in self.loans:
            return "unknown_loan"
        if (isbn := self.loans[issued_id][4]) in self.status:
            self.status[isbn] = "yes"
        return "returned"
