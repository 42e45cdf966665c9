from buysignal.cli import main

main()
