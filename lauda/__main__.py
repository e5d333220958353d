from lauda.cli import main

raise SystemExit(main())
