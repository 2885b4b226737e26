import sys

from tradelens.plans.jobs import main

sys.exit(main())
