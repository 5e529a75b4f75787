import sys

from rental_lake.cli import main

sys.exit(main())
