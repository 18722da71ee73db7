"""Options that control how the site reports are calculated."""

from dataclasses import dataclass

from tillroll.operators.ranking import DEFAULT_TOP_N


@dataclass(frozen=True)
class ReportOptions:
    """Report settings. Defaults use the legacy definitions so new runs stay comparable with stored results.

    Attributes:
        places: Maximum number of rows in each ranking.
        corrected_rankings: Exclude refunds and voids from rankings, rank each product or category once,
            omit lines without a department from department rankings, and sort null quantities last.
        sales_only: Exclude refunds, voids and tickets with no transaction type from the daily count,
            amount and wait time.
        min_card_uses: Minimum number of payments for a card account to count as a recurring customer.
        mask_accounts: Replace each card account with a hash in the output.
    """

    places: int = DEFAULT_TOP_N
    corrected_rankings: bool = False
    sales_only: bool = False
    min_card_uses: int = 1
    mask_accounts: bool = False


DEFAULT_OPTIONS = ReportOptions()
CORRECTED_OPTIONS = ReportOptions(corrected_rankings=True)
