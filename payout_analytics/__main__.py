import sys

from payout_analytics.cli import main

sys.exit(main())
